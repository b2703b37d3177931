WITH facts AS (
    SELECT 'events' AS fact, user_key, date_key, device_key, geo_key FROM legacy_events
    UNION ALL SELECT 'sessions', user_key, date_key, device_key, geo_key FROM legacy_sessions
)
SELECT fact, dimension, missing_key, count(*) AS orphan_rows, count(DISTINCT user_key) AS users,
    min(date_key) AS first_date, max(date_key) AS last_date
FROM (
    SELECT *, 'device' AS dimension, device_key AS missing_key
    FROM facts ANTI JOIN legacy_devices USING (device_key)
    UNION ALL SELECT *, 'geo', geo_key FROM facts ANTI JOIN legacy_geos USING (geo_key)
)
GROUP BY ALL
