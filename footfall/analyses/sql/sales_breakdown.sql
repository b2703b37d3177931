WITH lines AS (SELECT * FROM ({{item_lines}}) WHERE event_name = 'purchase')
SELECT breakdown, member, count(*) AS item_lines, count(DISTINCT item_id) AS products,
    sum(quantity)::BIGINT AS units, sum(item_revenue_in_usd::DECIMAL(38, 6))::DOUBLE AS revenue_usd,
    revenue_usd / (SELECT nullif(sum(item_revenue_in_usd::DECIMAL(38, 6)), 0) FROM lines)
        AS revenue_share
FROM (
    SELECT lines.*, unnest(['brand', 'category', 'coupon']) AS breakdown,
        unnest([product.item_brand, product.item_category, coupon]) AS member
    FROM lines LEFT JOIN ({{dim_item}}) product ON item_id = item_key
)
GROUP BY breakdown, member
