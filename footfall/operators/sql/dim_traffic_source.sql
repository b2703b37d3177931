SELECT latest.* EXCLUDE (event_timestamp), channel AS first_user_default_channel_group
FROM (
    SELECT DISTINCT ON (traffic_source_key) traffic_source_key, event_timestamp,
        traffic_medium, traffic_campaign, traffic_source
    FROM ({{flat_events}})
    ORDER BY ALL DESC NULLS LAST
) latest
JOIN ({{channel_groups}}) ON source = lower(coalesce(traffic_source, ''))
    AND medium = lower(coalesce(traffic_medium, ''))
    AND campaign = lower(coalesce(traffic_campaign, ''))
