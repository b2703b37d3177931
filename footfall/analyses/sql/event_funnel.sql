WITH counted AS (
    SELECT step::BIGINT AS step, event_name, count(shard) AS events,
        count(DISTINCT [user_pseudo_id]) FILTER (shard IS NOT NULL) AS users
    FROM (VALUES (1, 'view_item'), (2, 'add_to_cart'), (3, 'purchase')) steps (step, event_name)
    LEFT JOIN export_events USING (event_name)
    GROUP BY ALL
)
SELECT *, events / nullif(lag(events) OVER (ORDER BY step), 0) AS step_rate,
    1 - step_rate AS drop_off,
    events / nullif(first(events) OVER (ORDER BY step), 0) AS overall_rate
FROM counted
