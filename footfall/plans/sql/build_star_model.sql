SELECT 'fact_events' AS table_name, count(*) AS row_count, count(DISTINCT #1) AS distinct_keys
FROM ({{flatten_events}})
UNION ALL SELECT 'fact_sessions', count(*), count(DISTINCT #1) FROM ({{fact_sessions}})
UNION ALL SELECT 'dim_device', count(*), count(DISTINCT #1) FROM ({{dim_device}})
UNION ALL SELECT 'dim_geo', count(*), count(DISTINCT #1) FROM ({{dim_geo}})
UNION ALL SELECT 'dim_traffic_source', count(*), count(DISTINCT #1) FROM ({{dim_traffic_source}})
UNION ALL SELECT 'dim_app_info', count(*), count(DISTINCT #1) FROM ({{dim_app_info}})
UNION ALL SELECT 'dim_user', count(*), count(DISTINCT #1) FROM ({{dim_user}})
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT #1) FROM ({{calendar}})
UNION ALL (
    WITH export_events AS ({{history_rows}})
    SELECT 'dim_item', count(*), count(DISTINCT #1) FROM ({{dim_item}})
    UNION ALL
    SELECT 'fact_event_items', count(*), count(DISTINCT #1) FROM ({{flatten_event_items}})
    UNION ALL
    SELECT 'bridge_event_params', count(*), count(DISTINCT #1) FROM ({{flatten_event_params}})
    UNION ALL
    SELECT 'bridge_user_properties', count(*), count(DISTINCT #1) FROM ({{flatten_user_properties}})
)
