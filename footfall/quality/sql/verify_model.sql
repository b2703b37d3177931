WITH events AS ({{flatten_events}}), sizes AS ({{build_star_model}})
SELECT 'row_count' AS section, table_name AS subject, row_count, NULL::BIGINT AS other_count
FROM sizes
UNION ALL
SELECT 'dimension_keys', * FROM sizes
WHERE table_name IN ('dim_device', 'dim_geo', 'dim_traffic_source', 'dim_item', 'dim_user')
UNION ALL (
    SELECT 'duplicate_id', event_id, count(*) AS copies, NULL FROM events
    GROUP BY event_id HAVING copies > 1 ORDER BY copies DESC, event_id NULLS FIRST LIMIT 10
)
UNION ALL
SELECT 'orphans', replace(test, 'orphans_events_to_dim_', '') AS dimension, failing_rows, NULL
FROM ({{model_rules}}) WHERE dimension IN ('device', 'geo', 'traffic_source')
UNION ALL
SELECT 'platform', platform, count(*), count(app_info_key) FROM events GROUP BY platform
