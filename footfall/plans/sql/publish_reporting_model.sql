SELECT date_key, event_name, user_key, device_key, geo_key, traffic_source_key,
    purchase_revenue_in_usd, transaction_id, engagement_time_msec, session_number
FROM ({{flat_events}})
