-- Lookback metrics over [day-21, day-1] for every active key-day, by correlated aggregates.
WITH ev AS (
    SELECT * FROM ({events}) e
    WHERE user_id IS NOT NULL AND value_prop IS NOT NULL AND day IS NOT NULL
),
k AS (SELECT DISTINCT user_id, value_prop, day FROM ev)
SELECT k.user_id, k.value_prop, k.day,
    CAST(count(*) FILTER (WHERE e.source = 'prints') AS BIGINT) AS prior_prints,
    CAST(count(*) FILTER (WHERE e.source = 'taps') AS BIGINT) AS prior_taps,
    CAST(count(*) FILTER (WHERE e.source = 'payments') AS BIGINT) AS prior_payments,
    CAST(count(DISTINCT e.day) FILTER (WHERE e.source = 'prints') AS BIGINT) AS print_days,
    CAST(count(DISTINCT e.day) FILTER (WHERE e.source = 'taps') AS BIGINT) AS tap_days,
    CAST(count(DISTINCT e.day) FILTER (WHERE e.source = 'payments') AS BIGINT) AS payment_days,
    CAST(coalesce(sum(CAST(CAST(e.total AS VARCHAR) AS DECIMAL(38, 18))), 0) AS DOUBLE) AS prior_amount
FROM k LEFT JOIN ev e
  ON e.user_id = k.user_id AND e.value_prop = k.value_prop
 AND e.day BETWEEN k.day - 21 AND k.day - 1
GROUP BY k.user_id, k.value_prop, k.day
