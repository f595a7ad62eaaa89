-- Payment rows as text survives a CSV round trip: empty text reads back as null.
SELECT nullif(pay_date, '') AS pay_date, total, user_id, nullif(value_prop, '') AS value_prop
FROM payments
