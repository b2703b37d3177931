-- Export rows with their ordinal and id.
SELECT *, {{event_id}} AS event_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_pseudo_id, event_name, event_timestamp, event_bundle_sequence_id
        ORDER BY to_json(coalesce(event_params, []))::VARCHAR,
        to_json(coalesce(items, []))::VARCHAR,
            event_date NULLS FIRST,
            to_json(struct_pack(
                event_previous_timestamp, event_value_in_usd, event_server_timestamp_offset,
                user_id,
                privacy_info, user_first_touch_timestamp, user_ltv, device, geo, app_info,
                traffic_source, stream_id, platform, event_dimensions, ecommerce
            ))::VARCHAR
    ) AS ordinal
    FROM ({{dated_export}})
)
