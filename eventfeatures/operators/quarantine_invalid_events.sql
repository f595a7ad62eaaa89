-- Every input row with the first failing check, null when usable.
WITH ev AS ({events})
SELECT source, raw_day, user_id, value_prop,
    CASE WHEN user_id IS NULL THEN 'null_user' WHEN value_prop IS NULL THEN 'null_offer'
         WHEN day IS NULL THEN 'bad_date' END AS reason
FROM ev
