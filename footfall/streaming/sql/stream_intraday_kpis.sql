SELECT date_trunc('hour', make_timestamp(event_timestamp)) AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS events, count(DISTINCT [user_pseudo_id]) AS users,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    sum(purchase_revenue_in_usd::DECIMAL(38, 6))::DOUBLE AS revenue_usd
FROM (
    SELECT DISTINCT payload, event_timestamp, event_name, user_pseudo_id, purchase_revenue_in_usd
    FROM ({{ingest_json_export}}) JOIN export_lines USING (line_id)
    WHERE event_timestamp IS NOT NULL
)
GROUP BY hour_start
