-- Print rows dated within the eight days ending at the latest valid print date.
WITH p AS (
    SELECT {date_day} AS day, user_id, event_data.value_prop AS value_prop,
        event_data.position AS position, landed_at
    FROM prints
),
a AS (SELECT max(day) AS anchor FROM p)
SELECT day, user_id, value_prop, position, landed_at
FROM p, a WHERE day BETWEEN anchor - 7 AND anchor
