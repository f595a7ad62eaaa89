-- Each payment of a known user, offer and date with the latest print or tap of
-- the same user and offer on its day or in the 21 days before.
WITH c AS (
    SELECT user_id, event_data.value_prop AS value_prop, {date_day} AS day, 0 AS tap FROM prints
    UNION ALL
    SELECT user_id, event_data.value_prop, {date_day}, 1 FROM taps
),
p AS (
    SELECT row_number() OVER () AS n, {date_pay} AS pay_date, user_id, value_prop, total FROM payments
),
m AS (
    SELECT p.n, max(c.day) AS contact_day, arg_max(c.tap, (c.day, c.tap)) AS tap
    FROM p JOIN c ON c.user_id = p.user_id AND c.value_prop = p.value_prop
        AND c.day BETWEEN p.pay_date - 21 AND p.pay_date
    GROUP BY p.n
)
SELECT p.pay_date, p.user_id, p.value_prop, p.total,
    CASE m.tap WHEN 1 THEN 'tap' WHEN 0 THEN 'print' ELSE 'none' END AS contact,
    m.contact_day, CAST(p.pay_date - m.contact_day AS INTEGER) AS days
FROM p LEFT JOIN m ON m.n = p.n
WHERE p.user_id IS NOT NULL AND p.value_prop IS NOT NULL AND p.pay_date IS NOT NULL
