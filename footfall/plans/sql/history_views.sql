WITH ranges AS (
    SELECT stage, min(shard) AS first_shard, max(shard) AS last_shard,
        unnest(['fact_event_items', 'bridge_event_params', 'bridge_user_properties']) AS view_name
    FROM ({{loaded_rows}})
    JOIN (VALUES ('first', '20241215'), ('second', '99991231')) stages (stage, up_to)
        ON shard <= up_to
    GROUP BY stage
), entries AS (
    SELECT shard, 'fact_event_items' AS listed_in, unnest(items).item_id AS member
    FROM export_events
    UNION ALL SELECT shard, 'bridge_event_params', unnest(event_params).key FROM export_events
    UNION ALL SELECT shard, 'bridge_user_properties', unnest(user_properties).key FROM export_events
)
SELECT stage, view_name, strptime(first_shard, '%Y%m%d')::DATE AS range_start,
    strptime(last_shard, '%Y%m%d')::DATE AS range_end,
    count(shard) AS row_count, count(DISTINCT member) AS distinct_members
FROM ranges LEFT JOIN entries ON listed_in = view_name AND shard BETWEEN first_shard AND last_shard
GROUP BY ALL
