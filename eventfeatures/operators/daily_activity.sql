-- One row per user, offer and valid date with row counts and exact amount.
WITH ev AS ({events})
SELECT user_id, value_prop, day,
    CAST(count(*) FILTER (WHERE source = 'prints') AS BIGINT) AS n_prints,
    CAST(count(*) FILTER (WHERE source = 'taps') AS BIGINT) AS n_taps,
    CAST(count(*) FILTER (WHERE source = 'payments') AS BIGINT) AS n_payments,
    CAST(coalesce(sum(CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 18))), 0) AS DOUBLE) AS amount
FROM ev
WHERE user_id IS NOT NULL AND value_prop IS NOT NULL AND day IS NOT NULL
GROUP BY user_id, value_prop, day
