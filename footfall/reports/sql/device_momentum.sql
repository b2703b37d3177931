WITH categories AS (
    SELECT coalesce(device_category, 'Unknown') AS category,
        count(DISTINCT [user_key]) FILTER (is_current) AS new_users,
        nullif(count(DISTINCT [user_key]) FILTER (available AND NOT is_current), 0)
            AS previous_new_users
    FROM ({{compared_activity}})
    WHERE event_name IN ('first_visit', 'first_open')
    GROUP BY category
), leaders AS (
    SELECT category AS device_category, rank() OVER (ORDER BY new_users DESC) - 1 AS position,
        new_users, previous_new_users, new_users - coalesce(previous_new_users, 0) AS change_abs
    FROM categories WHERE new_users > 0
    QUALIFY position < 5
)
SELECT *, change_abs / previous_new_users AS change_pct,
    change_abs / nullif(max(abs(change_abs)) OVER (), 0) AS change_ratio
FROM leaders
