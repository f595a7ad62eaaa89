WITH has AS (
    SELECT DISTINCT user_id, lower(trim(nfc_normalize(value_prop), ' ' || chr(9))) AS offer
    FROM payments
    WHERE user_id IS NOT NULL AND trim(value_prop, ' ' || chr(9)) != ''
), n AS (
    SELECT offer, count(*) AS users FROM has GROUP BY offer
), near AS (
    SELECT a.offer AS p, b.offer AS o,
           CAST(count(*) * count(*) AS DOUBLE) / (any_value(x.users) * any_value(y.users)) AS score
    FROM has a JOIN has b ON a.user_id = b.user_id AND a.offer != b.offer
    JOIN n x ON x.offer = a.offer JOIN n y ON y.offer = b.offer
    GROUP BY a.offer, b.offer
), candidates AS (
    SELECT h.user_id, near.o AS value_prop, near.score, near.p AS based_on
    FROM has h JOIN near ON near.p = h.offer
    WHERE NOT EXISTS (FROM has k WHERE k.user_id = h.user_id AND k.offer = near.o)
    QUALIFY row_number() OVER (PARTITION BY h.user_id, near.o ORDER BY near.score DESC, near.p) = 1
)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS rank, value_prop, score, based_on
FROM candidates
WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, value_prop)
QUALIFY row_number() OVER w <= 3
