-- Earliest valid tap date and tap rows per user and offer (null keys grouped).
SELECT user_id, event_data.value_prop AS value_prop, min({date_day}) AS first_tap,
    CAST(count(*) AS BIGINT) AS taps
FROM taps GROUP BY user_id, event_data.value_prop
