SELECT date_key, count(*) AS events, count(DISTINCT event_id) AS distinct_ids,
    max(event_id) AS max_event_id, count(DISTINCT user_key) AS users,
    sum(purchase_revenue_in_usd::DECIMAL(38, 6))::DOUBLE AS revenue_usd
FROM ({{flatten_events}})
GROUP BY date_key
