SELECT entrance_page, count(*) AS sessions, count(*) FILTER (is_engaged) AS engaged_sessions,
    engaged_sessions / sessions AS engagement_rate, 1 - engagement_rate AS bounce_rate,
    avg(session_duration_seconds) AS mean_duration_seconds,
    count(*) FILTER (has_purchase) AS buying_sessions
FROM ({{fact_sessions}})
GROUP BY entrance_page
