-- Per input table: rows, repeats, null and unreadable keys and dates, usable rows.
WITH ev AS ({events}),
rep AS (
    SELECT 'prints' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prints)) AS n FROM prints
    UNION ALL SELECT 'taps', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM taps)) FROM taps
    UNION ALL SELECT 'payments', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) FROM payments
)
SELECT ev.source AS table_name,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(any_value(rep.n) AS BIGINT) AS repeated_rows,
    CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user,
    CAST(count(*) FILTER (WHERE value_prop IS NULL) AS BIGINT) AS null_offer,
    CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS bad_date,
    CAST(count(*) FILTER (WHERE ev.source = 'payments' AND total IS NULL) AS BIGINT) AS null_total,
    CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND value_prop IS NOT NULL AND day IS NOT NULL) AS BIGINT) AS usable
FROM ev JOIN rep ON rep.table_name = ev.source
GROUP BY ev.source
