-- Sessions, with attributes of their first event.
WITH events AS (SELECT * FROM ({{flat_events}}) WHERE session_id IS NOT NULL)
SELECT user_key, session_id,
    min(date_key) OVER visit AS date_key,
    min(event_timestamp) OVER visit AS session_start_ts,
    max(event_timestamp) OVER visit AS session_end_ts,
    (session_end_ts - session_start_ts) // 1000000 AS session_duration_seconds,
    count(*) OVER visit AS event_count,
    coalesce(bool_or(event_name = 'purchase') OVER visit, false) AS has_purchase,
    (sum(purchase_revenue_in_usd::DECIMAL(38, 6)) OVER visit)::DOUBLE AS session_revenue_usd,
    bool_or(session_engaged = '1') OVER visit AS is_engaged,
    page_location AS entrance_page, device_key, geo_key, traffic_source_key,
    nullif(device_category, '') AS device_category, nullif(country, '') AS country,
    nullif(traffic_source, '') AS source, nullif(traffic_medium, '') AS medium,
    nullif(traffic_campaign, '') AS campaign
FROM events
WINDOW visit AS (PARTITION BY user_key, session_id)
QUALIFY row_number() OVER (
    PARTITION BY user_key, session_id
    ORDER BY event_timestamp NULLS FIRST, page_location NULLS FIRST,
        device_key, geo_key, traffic_source_key
) = 1
