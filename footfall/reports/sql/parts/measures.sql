-- The eight measures over rows of activity. A list around the user lets null count as one.
nullif(count(DISTINCT [user_key]) FILTER (NOT is_session), 0) AS total_users,
nullif(count(DISTINCT [user_key]) FILTER (event_name IN ('first_visit', 'first_open')), 0)
    AS new_users,
nullif(count(*) FILTER (is_session), 0) AS sessions,
nullif(count(*) FILTER (event_name = 'purchase'), 0) AS purchases,
sum(purchase_revenue_in_usd::DECIMAL(38, 6))::DOUBLE AS revenue,
purchases / sessions AS ecvr,
nullif(count(*) FILTER (is_engaged), 0) / sessions AS engagement_rate,
revenue / total_users AS revenue_per_user
