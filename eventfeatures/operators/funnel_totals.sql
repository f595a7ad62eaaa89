-- Row counts, distinct users and amounts of all events with a date, for every
-- combination of offer, week and slot.  Payments have no slot.
WITH ev AS ({events}),
e AS (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week FROM ev WHERE day IS NOT NULL),
g AS (
    SELECT grouping(value_prop) = 0 AS by_offer, grouping(week) = 0 AS by_week, grouping(position) = 0 AS by_slot,
        value_prop, week, position,
        count(*) FILTER (WHERE source = 'prints') AS prints, count(*) FILTER (WHERE source = 'taps') AS taps,
        count(*) FILTER (WHERE source = 'payments') AS payments,
        count(DISTINCT user_id) FILTER (WHERE source = 'prints') AS print_users,
        count(DISTINCT user_id) FILTER (WHERE source = 'taps') AS tap_users,
        count(DISTINCT user_id) FILTER (WHERE source = 'payments') AS pay_users,
        CAST(coalesce(sum(CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 18))), 0) AS DOUBLE) AS amount
    FROM e GROUP BY CUBE (value_prop, week, position)
)
SELECT by_offer, by_week, by_slot, value_prop, week, position, prints, taps,
    CASE WHEN NOT by_slot THEN payments END AS payments, print_users, tap_users,
    CASE WHEN NOT by_slot THEN pay_users END AS pay_users, CASE WHEN NOT by_slot THEN amount END AS amount,
    CASE WHEN prints > 0 THEN taps / prints END AS ctr
FROM g
WHERE NOT by_slot OR prints + taps > 0
