SELECT * FROM (
    SELECT fact, event_id, user_key, session_id, date_key, device_key, geo_key,
        NOT EXISTS (FROM legacy_devices d WHERE d.device_key = f.device_key) AS no_device,
        NOT EXISTS (FROM legacy_geos g WHERE g.geo_key = f.geo_key) AS no_geo,
        NOT EXISTS (FROM ({{calendar}}) c WHERE c.date_key = f.date_key) AS no_date
    FROM (
        SELECT 'events' AS fact, * FROM legacy_events
        UNION ALL BY NAME SELECT 'sessions' AS fact, * FROM legacy_sessions
    ) f
)
WHERE no_device OR no_geo OR no_date
