WITH keys AS (
    SELECT 'device' AS dimension, device_key AS key, count(*) AS n, count(DISTINCT d) AS versions,
        (SELECT count(*) FROM legacy_events e WHERE e.device_key = d.device_key) AS events
    FROM legacy_devices d GROUP BY device_key
    UNION ALL
    SELECT 'geo', geo_key, count(*), count(DISTINCT d),
        (SELECT count(*) FROM legacy_events e WHERE e.geo_key = d.geo_key)
    FROM legacy_geos d GROUP BY geo_key
)
SELECT dimension, coalesce(sum(n), 0)::BIGINT AS row_count, count(key) AS distinct_keys,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
    count(key) FILTER (n > 1) AS repeated_keys,
    count(key) FILTER (versions > 1) AS conflicting_keys,
    coalesce(sum((n - 1) * events), 0)::BIGINT AS extra_event_rows
FROM (VALUES ('device'), ('geo')) dimensions (dimension) LEFT JOIN keys USING (dimension)
GROUP BY dimension
