SELECT * EXCLUDE (event_timestamp) FROM (
    SELECT DISTINCT ON (app_info_key) app_info_key, event_timestamp,
        app_id, app_version, install_store, firebase_app_id, install_source
    FROM ({{flat_events}})
    WHERE app_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
