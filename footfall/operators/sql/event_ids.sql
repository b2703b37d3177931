SELECT user_pseudo_id, event_name, event_timestamp, event_bundle_sequence_id, ordinal, event_id
FROM ({{numbered_export}})
