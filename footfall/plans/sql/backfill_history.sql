WITH stored AS (
    WITH export_events AS ({{loaded_rows}})
    SELECT date_key, 1 AS events, purchase_revenue_in_usd FROM ({{flat_events}})
    UNION ALL BY NAME SELECT date_key, 1 AS sessions FROM ({{fact_sessions}})
    UNION ALL BY NAME SELECT first_seen_date AS date_key, 1 AS first_seen_users FROM ({{dim_user}})
), viewed AS (
    SELECT date_key, len(items) AS item_rows, len(event_params) AS param_rows,
        len(user_properties) AS property_rows
    FROM ({{dated_export}})
    WHERE strptime(shard, '%Y%m%d')
        BETWEEN (SELECT min(date_key) FROM stored) AND (SELECT max(date_key) FROM stored)
)
SELECT date_trunc('month', date_key)::DATE AS month_start, count(events) AS events,
    coalesce(sum(COLUMNS('.*_rows')), 0)::BIGINT,
    count(sessions) AS sessions, count(first_seen_users) AS first_seen_users,
    sum(purchase_revenue_in_usd::DECIMAL(38, 6))::DOUBLE AS revenue_usd
FROM (FROM stored UNION ALL BY NAME FROM viewed) counted
GROUP BY month_start
HAVING count(counted.events) > 0
