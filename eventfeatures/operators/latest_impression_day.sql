-- The anchor: latest valid print date.
SELECT max({date_day}) AS anchor FROM prints
