-- Prints and taps with the offer and slot as flat columns.
SELECT 'prints' AS source, day, user_id, event_data.value_prop AS value_prop,
    event_data.position AS position, landed_at FROM prints
UNION ALL
SELECT 'taps', day, user_id, event_data.value_prop, event_data.position, landed_at FROM taps
