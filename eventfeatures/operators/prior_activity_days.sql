-- Each recent print day of a key with every earlier active day of its 21-day lookback.
WITH ev AS (
    SELECT * FROM ({events}) e
    WHERE user_id IS NOT NULL AND value_prop IS NOT NULL AND day IS NOT NULL
),
a AS (SELECT max(day) AS anchor FROM ({events}) x WHERE source = 'prints'),
r AS (
    SELECT DISTINCT day, user_id, value_prop FROM ev, a
    WHERE source = 'prints' AND day BETWEEN anchor - 7 AND anchor
),
d AS (
    SELECT user_id, value_prop, day,
        count(*) FILTER (WHERE source = 'prints') AS prints,
        count(*) FILTER (WHERE source = 'taps') AS taps,
        count(*) FILTER (WHERE source = 'payments') AS payments,
        coalesce(sum(CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 18))), 0) AS amount
    FROM ev GROUP BY user_id, value_prop, day
)
SELECT r.day, r.user_id, r.value_prop, d.day AS prior_day,
    CAST(d.prints AS BIGINT) AS prints, CAST(d.taps AS BIGINT) AS taps,
    CAST(d.payments AS BIGINT) AS payments, CAST(d.amount AS DOUBLE) AS amount
FROM r JOIN d ON d.user_id = r.user_id AND d.value_prop = r.value_prop
 AND d.day BETWEEN r.day - 21 AND r.day - 1
