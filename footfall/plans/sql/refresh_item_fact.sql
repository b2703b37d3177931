WITH delivered AS ({{restated_export}}), stored AS ({{reloaded_rows}})
FROM (
    WITH export_events AS (
        FROM delivered
        WHERE shard BETWEEN (SELECT min(shard) FROM stored) AND (SELECT max(shard) FROM stored)
    ), totals AS (
        SELECT item.item_id, count(*) AS item_lines,
            count(event_timestamp) FILTER (event_date = shard) AS linked_lines,
            sum(item.item_revenue_in_usd::DECIMAL(38, 6))::DOUBLE AS revenue_usd
        FROM (SELECT shard, event_date, event_timestamp, unnest(items) AS item FROM export_events)
        GROUP BY item.item_id
    )
    SELECT item_id, products.* EXCLUDE (item_key), item_lines, linked_lines, revenue_usd
    FROM totals LEFT JOIN ({{dim_item}}) products ON item_id = item_key
)
