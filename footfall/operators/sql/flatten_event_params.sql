SELECT * RENAME (key AS param_key)
FROM (SELECT event_id, date_key, unnest(event_params, recursive := true) FROM ({{numbered_export}}))
