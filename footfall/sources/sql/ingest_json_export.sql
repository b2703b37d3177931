SELECT line_id, status,
    event ->> '$.event_name' AS event_name,
    (event ->> '$.event_timestamp')::BIGINT AS event_timestamp,
    event ->> '$.user_pseudo_id' AS user_pseudo_id,
    event ->> '$.stream_id' AS stream_id,
    event ->> '$.privacy_info.analytics_storage' AS analytics_storage,
    event ->> '$.geo.country' AS country,
    (event ->> '$.ecommerce.purchase_revenue_in_usd')::DOUBLE AS purchase_revenue_in_usd,
    [
        (p ->> '$.value.int_value') FOR p IN json_extract(event, '$.event_params[*]')
        IF (p ->> '$.key') = 'ga_session_id'
    ][1]::BIGINT AS session_id,
    if(status = 'ok', coalesce(json_array_length(event, '$.items'), 0), NULL)::BIGINT AS item_count,
    event ->> '$.items[0].item_list_index' AS first_list_index
FROM ({{graded_lines}})
