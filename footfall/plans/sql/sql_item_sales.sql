SELECT platform, item_brand, count(*) AS item_lines, sum(quantity)::BIGINT AS units
FROM (
    SELECT platform, unnest(items, max_depth := 2) FROM export_events WHERE event_name = 'purchase'
)
GROUP BY platform, item_brand
