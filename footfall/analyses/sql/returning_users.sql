SELECT if(last_seen_date > first_seen_date, 'returning', 'single_day') AS segment,
    count(*) AS users,
    count(*) / sum(count(*)) OVER () AS user_share,
    avg(last_seen_date - first_seen_date) AS mean_span_days,
    sum(user_ltv_revenue::DECIMAL(38, 6))::DOUBLE AS ltv_revenue
FROM ({{dim_user}})
WHERE first_seen_date IS NOT NULL
GROUP BY segment
