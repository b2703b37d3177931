-- The model after a window load of every shard: its published tables' sizes, and its failed tests.
WITH delivered AS (FROM export_events), stored AS ({{loaded_rows}}), history AS (
    FROM delivered
    WHERE shard BETWEEN (SELECT min(shard) FROM stored) AND (SELECT max(shard) FROM stored)
), failed AS (
    SELECT test FROM (WITH export_events AS (FROM stored) FROM ({{model_rules}}))
    WHERE status = 'FAIL'
    UNION
    SELECT 'fact_events_matches_source_row_count'
    FROM history WHERE event_date IS DISTINCT FROM shard
), sizes (table_name, row_count) AS (
    FROM (
        WITH export_events AS (FROM stored)
        SELECT table_name, row_count FROM ({{build_star_model}})
        WHERE table_name NOT SIMILAR TO 'bridge.*|.*item.*'
    )
    UNION ALL SELECT 'fact_event_items', count(*) FROM (SELECT unnest(items) FROM history)
    UNION ALL SELECT 'dim_item', count(DISTINCT #1) FROM (SELECT unnest(items).item_id FROM history)
)
SELECT *, (SELECT coalesce(list(test), []) FROM failed) AS failed_tests FROM sizes
