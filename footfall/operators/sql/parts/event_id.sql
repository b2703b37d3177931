md5(coalesce(user_pseudo_id, '') || '|' || coalesce(event_name, '') || '|' || event_timestamp
    || '|' || coalesce(event_bundle_sequence_id::VARCHAR, '') || '|' || ordinal)
