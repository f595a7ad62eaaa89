-- Same-day tap label for each recent print row.
WITH p AS (
    SELECT {date_day} AS day, user_id, event_data.value_prop AS value_prop,
        event_data.position AS position
    FROM prints
),
a AS (SELECT max(day) AS anchor FROM p),
t AS (SELECT user_id, event_data.value_prop AS value_prop, {date_day} AS day FROM taps)
SELECT p.day, p.user_id, p.value_prop, p.position,
    CAST(EXISTS (SELECT 1 FROM t WHERE t.user_id = p.user_id AND t.value_prop = p.value_prop
                 AND t.day = p.day) AS INTEGER) AS clicked
FROM p, a WHERE p.day BETWEEN anchor - 7 AND anchor
