WITH delivered AS (
    SELECT * FROM export_events WHERE shard NOT BETWEEN '20250108' AND '20250110'
    UNION ALL BY NAME
    SELECT * FROM export_restated WHERE shard BETWEEN '20250108' AND '20250110'
), export_events AS (SELECT * FROM delivered WHERE event_date = shard)
SELECT date_key, date_key BETWEEN '2025-01-08' AND '2025-01-10' AS reloaded, events, revenue_usd,
    coalesce(sessions, 0) AS sessions, coalesce(last_seen_users, 0) AS last_seen_users
FROM ({{load_totals}})
LEFT JOIN (
    SELECT date_key, count(*) AS sessions FROM ({{fact_sessions}}) GROUP BY ALL
) USING (date_key)
LEFT JOIN (
    SELECT last_seen_date AS date_key, count(*) AS last_seen_users FROM ({{dim_user}}) GROUP BY ALL
) USING (date_key)
