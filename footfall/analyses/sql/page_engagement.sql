SELECT regexp_extract(page_location, '^[^?#]*') AS page,
    first(page_title ORDER BY event_timestamp DESC, page_title DESC)
        FILTER (page_title IS NOT NULL) AS page_title,
    count(*) FILTER (event_name = 'page_view') AS views,
    count(*) FILTER (is_entrance = 1) AS entrances,
    count(DISTINCT [user_key]) AS users,
    coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec,
    engagement_msec / 1000 / users AS engagement_seconds_per_user
FROM ({{flat_events}})
WHERE page_location IS NOT NULL
GROUP BY page
