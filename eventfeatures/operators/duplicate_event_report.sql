-- Stored rows occurring more than once, per table (all columns compared, nulls equal).
WITH g AS (
    SELECT 'prints' AS source, user_id, event_data.value_prop AS value_prop, day AS raw_day, landed_at, n
    FROM (SELECT day, event_data, user_id, landed_at, count(*) AS n FROM prints
          GROUP BY day, event_data, user_id, landed_at)
    UNION ALL
    SELECT 'taps', user_id, event_data.value_prop, day, landed_at, n
    FROM (SELECT day, event_data, user_id, landed_at, count(*) AS n FROM taps
          GROUP BY day, event_data, user_id, landed_at)
    UNION ALL
    SELECT 'payments', user_id, value_prop, pay_date, landed_at, n
    FROM (SELECT pay_date, total, user_id, value_prop, landed_at, count(*) AS n FROM payments
          GROUP BY pay_date, total, user_id, value_prop, landed_at)
)
SELECT source, user_id, value_prop, raw_day, landed_at, CAST(n AS BIGINT) AS copies FROM g WHERE n > 1
