WITH facts AS (
    SELECT 'fact_events' AS fact, purchase_revenue_in_usd AS revenue,
        unnest(['date', 'device', 'geo', 'traffic_source', 'user', 'app_info']) AS link,
        unnest([date_key::VARCHAR, device_key, geo_key, traffic_source_key, user_key, app_info_key])
            AS key
    FROM ({{flat_events}})
    UNION ALL
    SELECT 'fact_sessions', session_revenue_usd,
        unnest(['date', 'device', 'geo', 'traffic_source', 'user']),
        unnest([date_key::VARCHAR, device_key, geo_key, traffic_source_key, user_key])
    FROM ({{fact_sessions}})
    UNION ALL
    SELECT 'fact_event_items', item_revenue_in_usd,
        unnest(['date', 'item']), unnest([date_key::VARCHAR, item_id])
    FROM (WITH export_events AS ({{history_rows}}) FROM ({{item_lines}}))
), members (link, key, member) AS (
    SELECT 'date', date_key::VARCHAR, day_name FROM ({{calendar}})
    UNION ALL SELECT 'device', #1, browser_version FROM ({{dim_device}})
    UNION ALL SELECT 'geo', #1, country FROM ({{dim_geo}})
    UNION ALL
    SELECT 'traffic_source', #1, first_user_default_channel_group FROM ({{dim_traffic_source}})
    UNION ALL SELECT 'user', #1, first_seen_date::VARCHAR FROM ({{dim_user}})
    UNION ALL SELECT 'app_info', #1, app_version FROM ({{dim_app_info}})
    UNION ALL
    SELECT 'item', #1, item_category
    FROM (WITH export_events AS ({{history_rows}}) FROM ({{dim_item}}))
), bridges (fact, entry) AS (
    SELECT 'bridge_event_params', unnest(event_params).key FROM ({{history_rows}})
    UNION ALL SELECT 'bridge_user_properties', unnest(user_properties).key FROM ({{history_rows}})
)
SELECT fact, 'dim_' || link AS dimension, member, count(*) AS row_count,
    sum(revenue::DECIMAL(38, 6))::DOUBLE AS revenue_usd
FROM facts LEFT JOIN members USING (link, key)
GROUP BY fact, link, member
UNION ALL SELECT fact, NULL, entry, count(*), NULL FROM bridges GROUP BY fact, entry
