-- First-tap label for each recent print row.
WITH p AS (
    SELECT {date_day} AS day, user_id, event_data.value_prop AS value_prop,
        event_data.position AS position
    FROM prints
),
a AS (SELECT max(day) AS anchor FROM p),
ft AS (
    SELECT user_id, event_data.value_prop AS value_prop, min({date_day}) AS first_tap
    FROM taps GROUP BY ALL
)
SELECT p.day, p.user_id, p.value_prop, p.position,
    CAST(CASE WHEN (SELECT ft.first_tap FROM ft WHERE ft.user_id = p.user_id
                    AND ft.value_prop = p.value_prop) >= p.day THEN 1 ELSE 0 END AS INTEGER) AS clicked
FROM p, a WHERE p.day BETWEEN anchor - 7 AND anchor
