WITH entries AS (
    SELECT * EXCLUDE (event_params), unnest(event_params, recursive := true)
    FROM (
        SELECT row_number() OVER () AS event, event_name, user_pseudo_id, event_params,
            ecommerce.purchase_revenue_in_usd::DECIMAL(38, 6) AS amount
        FROM export_events
    )
), once AS (
    SELECT DISTINCT event, event_name, user_pseudo_id, amount, key AS param_key,
        coalesce(string_value, int_value::VARCHAR) AS param_value
    FROM entries WHERE key IN ('search_term', 'layout_variant', 'payment_type', 'percent_scrolled')
)
SELECT param_key, param_value, event_name, count(*) AS events,
    count(DISTINCT [user_pseudo_id]) AS users, sum(amount)::DOUBLE AS revenue_usd
FROM once
GROUP BY ALL
