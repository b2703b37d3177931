SELECT user_key, session_id, date_key, session_revenue_usd, device_category, browser_version,
    country, metro, traffic_source, first_user_default_channel_group, first_seen_date,
    user_ltv_revenue, is_weekend
FROM ({{fact_sessions}})
LEFT JOIN ({{dim_device}}) USING (device_key)
LEFT JOIN ({{dim_geo}}) USING (geo_key)
LEFT JOIN ({{dim_traffic_source}}) USING (traffic_source_key)
LEFT JOIN ({{dim_user}}) USING (user_key)
LEFT JOIN ({{calendar}}) USING (date_key)
