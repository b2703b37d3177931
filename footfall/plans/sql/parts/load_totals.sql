-- Control totals per day of rows that were loaded shard by shard.
SELECT strptime(shard, '%Y%m%d')::DATE AS date_key, count(*) AS events,
    count(DISTINCT {{event_id}}) AS distinct_ids, max({{event_id}}) AS max_event_id,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    sum(ecommerce.purchase_revenue_in_usd::DECIMAL(38, 6))::DOUBLE AS revenue_usd
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY shard, user_pseudo_id, event_name, event_timestamp, event_bundle_sequence_id
    ) AS ordinal
    FROM export_events
)
GROUP BY shard
