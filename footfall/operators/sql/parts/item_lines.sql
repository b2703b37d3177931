-- Each entry of an event's items, with a few columns of the event.
SELECT user_pseudo_id AS user_key, event_name, event_timestamp, date_key,
    [p.value FOR p IN event_params IF p.key = 'ga_session_id'][1].int_value AS session_id,
    unnest(items, max_depth := 2)
FROM ({{dated_export}})
