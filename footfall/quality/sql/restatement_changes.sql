WITH earlier AS (SELECT * FROM export_events WHERE shard BETWEEN '20250106' AND '20250110'),
later AS (
    SELECT * EXCLUDE (is_active_user) FROM export_restated
    WHERE shard BETWEEN '20250106' AND '20250110'
), identities AS (
    SELECT shard,
        count(*) FILTER (side = 0) AS same,
        count(*) FILTER (side < 0) AS gone,
        count(*) FILTER (side > 0) AS come,
        sum(side * ecommerce.purchase_revenue_in_usd::DECIMAL(28, 6)) AS amount
    FROM (
        SELECT *, 0 AS side FROM (FROM earlier INTERSECT ALL FROM later)
        UNION ALL SELECT *, -1 FROM (FROM earlier EXCEPT ALL FROM later)
        UNION ALL SELECT *, 1 FROM (FROM later EXCEPT ALL FROM earlier)
    )
    GROUP BY shard, user_pseudo_id, event_name, event_timestamp, event_bundle_sequence_id
)
SELECT shard,
    sum(same)::BIGINT AS unchanged_events,
    sum(least(gone, come))::BIGINT AS changed_events,
    sum(greatest(come - gone, 0))::BIGINT AS added_events,
    sum(greatest(gone - come, 0))::BIGINT AS removed_events,
    coalesce(sum(amount), 0)::DOUBLE AS revenue_change_usd
FROM identities
GROUP BY shard
