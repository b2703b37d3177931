-- The fourteen rules over the relations events, sessions, devices and geos.
WITH span AS (SELECT min(date_key) AS first_day, max(date_key) AS last_day FROM events)
SELECT
    fact_events_not_empty: (NOT EXISTS (FROM events))::BIGINT,
    fact_events_matches_source_row_count: abs((SELECT count(*) FROM events) - (
        SELECT count(*) FROM export_events
        JOIN span ON strptime(shard, '%Y%m%d') BETWEEN first_day AND last_day)),
    event_id_unique: (
        SELECT count(*) FILTER (n > 1) FROM (SELECT count(*) AS n FROM events GROUP BY event_id)),
    event_id_and_date_key_not_null: (SELECT count(*) - count(event_id || date_key) FROM events),
    dim_device_one_row_per_key: (SELECT count(*) - count(DISTINCT device_key) FROM devices),
    dim_geo_one_row_per_key: (SELECT count(*) - count(DISTINCT geo_key) FROM geos),
    orphans_events_to_dim_device:
        (SELECT count(*) FROM events ANTI JOIN devices USING (device_key)),
    orphans_events_to_dim_geo: (SELECT count(*) FROM events ANTI JOIN geos USING (geo_key)),
    orphans_sessions_to_dim_device:
        (SELECT count(*) FROM sessions ANTI JOIN devices USING (device_key)),
    orphans_sessions_to_dim_geo: (SELECT count(*) FROM sessions ANTI JOIN geos USING (geo_key)),
    sessions_account_for_all_events: abs(
        (SELECT count(session_id) FROM events) - (SELECT coalesce(sum(event_count), 0)
            FROM sessions)
    )::BIGINT,
    no_missing_days: (
        SELECT coalesce(max(date_key) - min(date_key) + 1 - count(DISTINCT date_key), 0)
        FROM events),
    data_is_fresh: (SELECT count(*) FROM span WHERE last_day < DATE '2025-01-12' - 3),
    duplicate_purchase_transaction_ids: (
        SELECT count(*) FILTER (n > 1) FROM (
            SELECT count(*) AS n FROM events
            WHERE event_name = 'purchase' AND transaction_id <> '(not set)'
            GROUP BY transaction_id))
