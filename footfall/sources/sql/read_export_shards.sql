SELECT shard, count(*) AS events,
    sum(coalesce(len(event_params), 0))::BIGINT AS param_entries,
    sum(coalesce(len(user_properties), 0))::BIGINT AS property_entries,
    sum(coalesce(len(items), 0))::BIGINT AS item_entries,
    min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
FROM (
    SELECT * FROM export_events WHERE shard NOT IN (SELECT shard FROM export_restated)
    UNION ALL BY NAME
    SELECT * FROM export_restated
)
WHERE shard BETWEEN '20241102' AND '20250131'
GROUP BY shard
