WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY user_key ORDER BY event_timestamp) AS gap
    FROM ({{flat_events}})
    WHERE user_key IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000000) OVER (
        PARTITION BY user_key ORDER BY event_timestamp) AS visit_number
    FROM gaps
)
SELECT user_key, visit_number, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts,
    count(*) AS event_count, count(DISTINCT session_id) AS exported_sessions,
    end_ts - start_ts >= 10000000 OR count(*) FILTER (event_name = 'purchase') > 0
        OR count(*) FILTER (event_name IN ('page_view', 'screen_view')) > 1 AS is_engaged
FROM numbered
GROUP BY user_key, visit_number
