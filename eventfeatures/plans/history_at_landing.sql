WITH landed AS (
    SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_on
    FROM ({events}) WHERE user_id IS NOT NULL AND value_prop IS NOT NULL
), shown AS (
    SELECT landed_on, user_id, value_prop, count(*) AS prints
    FROM landed WHERE source = 'prints' GROUP BY ALL
)
SELECT s.landed_on, s.user_id, s.value_prop, s.prints,
       count(*) FILTER (e.source = 'prints') AS known_prints,
       count(*) FILTER (e.source = 'taps') AS known_taps,
       count(*) FILTER (e.source = 'payments') AS known_payments,
       coalesce(CAST(sum(CAST(e.total AS DECIMAL(32, 12))) AS DOUBLE), 0) AS known_amount,
       max(e.day) FILTER (e.source = 'taps') AS last_tap
FROM shown s LEFT JOIN landed e
  ON e.user_id = s.user_id AND e.value_prop = s.value_prop AND e.landed_on < s.landed_on
GROUP BY s.landed_on, s.user_id, s.value_prop, s.prints
