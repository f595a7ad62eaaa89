-- Per recent print day and key: the raw ingredients of the feature table,
-- stated directly from their definitions with correlated aggregates over the
-- raw rows (no daily pre-aggregation).  The lookback in days, the days of the
-- output period and the final statement over the CTE f are parameters.
-- Views: prints, taps, payments.
WITH
p AS (
    SELECT user_id, event_data.value_prop AS value_prop, {date_day} AS day FROM prints
),
t AS (
    SELECT user_id, event_data.value_prop AS value_prop, {date_day} AS day FROM taps
),
pay AS (
    SELECT user_id, value_prop, {date_pay} AS day, CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 18)) AS total
    FROM payments
),
a AS (SELECT max(day) AS anchor FROM p),
g AS (
    SELECT day, user_id, value_prop, count(*) AS m
    FROM p, a
    WHERE user_id IS NOT NULL AND value_prop IS NOT NULL
      AND day BETWEEN anchor - ({recent} - 1) AND anchor
    GROUP BY day, user_id, value_prop
),
f AS (
    SELECT g.day, g.user_id, g.value_prop, g.m,
        (SELECT count(*) FROM p WHERE p.user_id = g.user_id AND p.value_prop = g.value_prop
            AND p.day BETWEEN g.day - {lookback} AND g.day - 1) AS v_rows,
        (SELECT count(DISTINCT p.day) FROM p WHERE p.user_id = g.user_id AND p.value_prop = g.value_prop
            AND p.day BETWEEN g.day - {lookback} AND g.day - 1) AS view_count,
        (SELECT count(*) FROM t WHERE t.user_id = g.user_id AND t.value_prop = g.value_prop
            AND t.day BETWEEN g.day - {lookback} AND g.day - 1) AS c_rows,
        (SELECT count(DISTINCT t.day) FROM t WHERE t.user_id = g.user_id AND t.value_prop = g.value_prop
            AND t.day BETWEEN g.day - {lookback} AND g.day - 1) AS click_count,
        (SELECT count(DISTINCT pay.day) FROM pay WHERE pay.user_id = g.user_id AND pay.value_prop = g.value_prop
            AND pay.day BETWEEN g.day - {lookback} AND g.day - 1) AS payment_count,
        (SELECT coalesce(sum(pay.total), 0) FROM pay WHERE pay.user_id = g.user_id AND pay.value_prop = g.value_prop
            AND pay.day BETWEEN g.day - {lookback} AND g.day - 1) AS s,
        (SELECT min(t.day) FROM t WHERE t.user_id = g.user_id AND t.value_prop = g.value_prop) AS first_tap,
        (SELECT count(*) FROM t WHERE t.user_id = g.user_id AND t.value_prop = g.value_prop
            AND t.day = g.day) AS same_day_taps
    FROM g
)
{select}
