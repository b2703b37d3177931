WITH events AS (
    SELECT *, event_name = 'purchase' AS bought FROM ({{flat_events}})
    WHERE event_name IN ('purchase', 'refund') AND date_key IS NOT NULL
), orders AS (
    SELECT transaction_id, min(date_key) AS order_day FROM events
    WHERE bought AND transaction_id <> '(not set)' GROUP BY ALL
), booked AS (
    SELECT if(bought, date_key, coalesce(order_day, date_key)) AS day,
        count(*) FILTER (bought) AS purchases, count(*) FILTER (NOT bought) AS refunds,
        count(*) FILTER (NOT bought AND order_day IS NULL) AS unmatched_refunds,
        coalesce(sum(purchase_revenue_in_usd::DECIMAL(38, 6)) FILTER (bought), 0) AS revenue_usd,
        coalesce(sum(shipping_value_in_usd::DECIMAL(38, 6)) FILTER (bought), 0) AS shipping_usd,
        coalesce(sum(tax_value_in_usd::DECIMAL(38, 6)) FILTER (bought), 0) AS tax_usd,
        coalesce(sum(refund_value_in_usd::DECIMAL(38, 6)) FILTER (NOT bought), 0) AS refund_usd,
        revenue_usd - refund_usd AS net_revenue_usd
    FROM events LEFT JOIN orders USING (transaction_id)
    GROUP BY day
)
SELECT day AS date_key, purchases, refunds, unmatched_refunds, COLUMNS('.*_usd')::DOUBLE FROM booked
