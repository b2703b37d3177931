SELECT transaction_id, event_timestamp, purchase_revenue_in_usd AS revenue_usd, user_key,
    count(*) OVER (PARTITION BY transaction_id) AS times_seen
FROM ({{flat_events}})
WHERE event_name = 'purchase' AND transaction_id <> '(not set)'
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY event_timestamp, revenue_usd DESC, user_key DESC
) = 1
