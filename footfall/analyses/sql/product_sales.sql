WITH lines AS (
    SELECT event, unnest(items, max_depth := 2)
    FROM (SELECT row_number() OVER () AS event, items
        FROM export_events WHERE event_name = 'purchase')
), sold AS (
    SELECT item_id, sum(quantity)::BIGINT AS units,
        sum(item_revenue_in_usd::DECIMAL(38, 6))::DOUBLE AS revenue_usd,
        count(DISTINCT event) AS purchases
    FROM lines GROUP BY item_id
)
SELECT item_id, item_name, item_brand, item_category, units, revenue_usd, purchases,
    rank() OVER (ORDER BY revenue_usd DESC) AS revenue_rank
FROM sold LEFT JOIN ({{dim_item}}) ON item_id = item_key
