-- Users by the week in which they first saw an offer, and how many of them
-- tapped and paid for it within one, two and three weeks from that day.
WITH ev AS ({events}),
e AS (SELECT * FROM ev WHERE user_id IS NOT NULL AND value_prop IS NOT NULL AND day IS NOT NULL),
f AS (SELECT user_id, value_prop, min(day) AS first_day FROM e WHERE source = 'prints' GROUP BY ALL),
k AS (
    SELECT f.*, w.weeks,
        (SELECT count(*) FROM e WHERE e.source = 'taps' AND e.user_id = f.user_id AND e.value_prop = f.value_prop
            AND e.day BETWEEN first_day AND first_day + 7 * w.weeks - 1) AS taps,
        (SELECT count(*) FROM e WHERE e.source = 'payments' AND e.user_id = f.user_id AND e.value_prop = f.value_prop
            AND e.day BETWEEN first_day AND first_day + 7 * w.weeks - 1) AS payments,
        (SELECT sum(CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 18))) FROM e
            WHERE e.source = 'payments' AND e.user_id = f.user_id AND e.value_prop = f.value_prop
            AND e.day BETWEEN first_day AND first_day + 7 * w.weeks - 1) AS amount
    FROM f, (SELECT CAST(unnest([1, 2, 3]) AS INTEGER) AS weeks) w
)
SELECT value_prop, CAST(date_trunc('week', first_day) AS DATE) AS cohort_week, weeks, count(*) AS users,
    count(*) FILTER (WHERE taps > 0) AS tapped, count(*) FILTER (WHERE payments > 0) AS paid,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount
FROM k
WHERE CAST(date_trunc('week', first_day) AS DATE) + 7 * weeks + 5 <= (SELECT max(day) FROM ev WHERE source = 'prints')
GROUP BY ALL
