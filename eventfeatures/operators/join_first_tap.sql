-- Each recent print row with its key's first tap date when on or after the print day.
WITH p AS (
    SELECT {date_day} AS day, user_id, event_data.value_prop AS value_prop FROM prints
),
a AS (SELECT max(day) AS anchor FROM p),
ft AS (
    SELECT user_id, event_data.value_prop AS value_prop, min({date_day}) AS first_tap
    FROM taps GROUP BY ALL
)
SELECT p.day, p.user_id, p.value_prop,
    (SELECT CASE WHEN ft.first_tap >= p.day THEN ft.first_tap END FROM ft
     WHERE ft.user_id = p.user_id AND ft.value_prop = p.value_prop) AS click_day
FROM p, a WHERE p.day BETWEEN anchor - 7 AND anchor
