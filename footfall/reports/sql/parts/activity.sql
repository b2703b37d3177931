-- Events and sessions below each other, under the attributes that reports group by.
SELECT false AS is_session, date_key, user_key, event_name, purchase_revenue_in_usd,
    nullif(device_category, '') AS device_category, nullif(country, '') AS country,
    nullif(traffic_source, '') AS source, nullif(traffic_medium, '') AS medium,
    nullif(traffic_campaign, '') AS campaign
FROM ({{flat_events}})
UNION ALL BY NAME
SELECT true AS is_session, date_key, is_engaged, device_category, country, source, medium, campaign
FROM ({{visits}})
