WITH events AS (
    SELECT * FROM ({{flat_events}})
    WHERE user_key IS NOT NULL AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT user_key, session_id, event_timestamp AS cart_ts, max(event_value_in_usd) AS cart_value_usd
FROM events cart
WHERE event_name = 'add_to_cart' AND NOT EXISTS (
    FROM events paid
    WHERE paid.event_name = 'purchase' AND paid.user_key = cart.user_key
        AND paid.session_id = cart.session_id
        AND paid.event_timestamp - cart.event_timestamp BETWEEN 0 AND 1800000000
)
GROUP BY ALL
