WITH once AS (
    SELECT user_id, event_id, min(ts) AS ts, coalesce(bool_or(event_type = 'click'), false) AS click,
           coalesce(bool_or(event_type = 'purchase'), false) AS purchase
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, event_id
), marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTES, true) AS new
    FROM once
), numbered AS (
    SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (click) AS clicks, count(*) FILTER (purchase) AS purchases
FROM numbered GROUP BY user_id, session
