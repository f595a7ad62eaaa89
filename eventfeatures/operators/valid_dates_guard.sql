-- Date validity per input table.
WITH ev AS ({events})
SELECT source AS table_name, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(day) AS BIGINT) AS valid_dates,
    CAST(count(*) FILTER (WHERE raw_day IS NOT NULL AND day IS NULL) AS BIGINT) AS invalid_dates,
    CAST(count(*) FILTER (WHERE raw_day IS NULL) AS BIGINT) AS null_dates,
    min(day) AS min_day, max(day) AS max_day
FROM ev GROUP BY source
