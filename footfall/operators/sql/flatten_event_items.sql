SELECT event_id, date_key, event_timestamp, unnest(items, max_depth := 2)
FROM ({{numbered_export}})
