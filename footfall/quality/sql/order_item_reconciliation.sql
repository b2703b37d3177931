SELECT user_pseudo_id AS user_key, event_timestamp, ecommerce.transaction_id,
    coalesce(len(items), 0) AS item_lines, ordered::DOUBLE AS order_revenue_usd,
    listed::DOUBLE AS item_revenue_usd, (ordered - listed)::DOUBLE AS difference_usd
FROM (
    SELECT *, coalesce(ecommerce.purchase_revenue_in_usd, 0)::DECIMAL(38, 6) AS ordered,
        coalesce(list_sum([i.item_revenue_in_usd::DECIMAL(38, 6) FOR i IN items]), 0) AS listed
    FROM export_events WHERE event_name = 'purchase'
)
WHERE abs(ordered - listed) >= 0.01
