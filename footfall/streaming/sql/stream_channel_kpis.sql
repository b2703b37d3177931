SELECT date_key, channel, count(*) AS events,
    count(*) FILTER (event_name IN ('first_visit', 'first_open')) AS first_visits,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    sum(purchase_revenue_in_usd::DECIMAL(38, 6))::DOUBLE AS revenue_usd
FROM ({{classified_activity}})
WHERE NOT is_session
GROUP BY date_key, channel
