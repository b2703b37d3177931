WITH entries AS MATERIALIZED (
    SELECT *, row_number() OVER () AS entry FROM ({{item_lines}})
    WHERE COLUMNS(['user_key', 'session_id', 'event_timestamp', 'item_id']) IS NOT NULL
), impressions AS (
    SELECT *, 'list' AS kind, item_list_id AS placement
    FROM entries WHERE event_name = 'view_item_list'
    UNION ALL SELECT *, 'promotion', promotion_id FROM entries WHERE event_name = 'view_promotion'
), credited AS (
    SELECT kind, placement, user_key, session_id, sold.item_revenue_in_usd
    FROM entries sold JOIN impressions shown USING (user_key, session_id, item_id)
    WHERE sold.event_name = 'purchase' AND shown.event_timestamp <= sold.event_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY sold.entry, kind ORDER BY shown.event_timestamp DESC, placement DESC NULLS LAST
    ) = 1
)
SELECT kind, placement,
    count(*) FILTER (NOT is_sale) AS impressions,
    count(DISTINCT (user_key, session_id)) FILTER (NOT is_sale) AS sessions,
    count(*) FILTER (is_sale) AS sold_lines,
    count(DISTINCT (user_key, session_id)) FILTER (is_sale) AS buying_sessions,
    coalesce(sum(item_revenue_in_usd::DECIMAL(38, 6)) FILTER (is_sale), 0)::DOUBLE AS revenue_usd
FROM (
    SELECT *, false AS is_sale FROM impressions
    UNION ALL BY NAME SELECT *, true AS is_sale FROM credited
)
GROUP BY kind, placement
