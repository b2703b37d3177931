SELECT transaction_id, count(*) AS purchases, count(DISTINCT user_key) AS users,
    min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
    sum(amount)::DOUBLE AS revenue_usd,
    (sum(amount) - first(amount ORDER BY event_timestamp, amount DESC))::DOUBLE
        AS excess_revenue_usd
FROM (SELECT *, coalesce(purchase_revenue_in_usd, 0)::DECIMAL(38, 6) AS amount
    FROM ({{flat_events}}))
WHERE event_name = 'purchase' AND transaction_id <> '(not set)'
GROUP BY transaction_id
HAVING purchases > 1
