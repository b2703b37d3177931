WITH RECURSIVE steps AS (
    SELECT unnest(range(1, 5)) AS step,
        unnest(['view_item', 'add_to_cart', 'begin_checkout', 'purchase']) AS event_name
), marks AS (
    SELECT [user_key] AS visitor, session_id, step, event_timestamp
    FROM ({{flat_events}}) JOIN steps USING (event_name)
    WHERE event_timestamp IS NOT NULL
), reached AS (
    SELECT * FROM marks WHERE step = 1
    UNION
    SELECT m.* FROM reached r JOIN marks m USING (visitor, session_id)
    WHERE m.step = r.step + 1 AND m.event_timestamp > r.event_timestamp
), depths AS (
    SELECT device_category, coalesce(max(step), 0) AS depth
    FROM (SELECT *, [user_key] AS visitor FROM ({{visits}}))
    LEFT JOIN reached USING (visitor, session_id)
    GROUP BY visitor, session_id, device_category
)
SELECT device_category, step, event_name, count(*) FILTER (depth >= step) AS sessions,
    sessions / nullif(count(*) FILTER (depth >= step - 1), 0) AS step_rate
FROM depths, steps
GROUP BY device_category, step, event_name
