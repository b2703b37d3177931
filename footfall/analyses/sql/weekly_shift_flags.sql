WITH visits AS ({{visits}}), weeks AS (
    SELECT day AS week_start FROM (
        SELECT unnest(generate_series(min(date_key) + 7, max(date_key) - 6, INTERVAL 1 DAY))::DATE
            AS day
        FROM visits
    )
    WHERE isodow(day) = 1
), counted AS (
    SELECT source, week_start, count(*) FILTER (date_key >= week_start) AS sessions,
        count(*) FILTER (date_key < week_start) AS previous_sessions,
        sessions - previous_sessions AS d
    FROM weeks JOIN visits ON date_key BETWEEN week_start - 7 AND week_start + 6
    GROUP BY source, week_start
)
SELECT * EXCLUDE (d), d / nullif(previous_sessions, 0) AS change_pct,
    if(d > 0, 'up', 'down') AS direction
FROM counted
WHERE d <> 0 AND 4 * abs(d) >= previous_sessions AND d * d >= 9 * (sessions + previous_sessions)
