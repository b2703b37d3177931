WITH visits AS (
    SELECT user_key, session_id, list(page ORDER BY event_timestamp, page) AS pages
    FROM (
        SELECT DISTINCT user_key, session_id, event_timestamp,
            regexp_extract(page_location, '^[^?#]*') AS page
        FROM ({{flat_events}}) WHERE event_name = 'page_view'
    )
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY user_key, session_id
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT (user_key, session_id)) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (SELECT *, unnest([NULL] || pages) AS from_page, unnest(pages) AS to_page FROM visits)
GROUP BY from_page, to_page
