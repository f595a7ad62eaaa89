-- Every input row with its raw date text and parsed date.
WITH ev AS ({events})
SELECT source, raw_day, day, user_id, value_prop FROM ev
