-- Each distinct stored print row once, payload flattened.
SELECT day, user_id, event_data.value_prop AS value_prop, event_data.position AS position, landed_at
FROM (SELECT DISTINCT day, event_data, user_id, landed_at FROM prints)
