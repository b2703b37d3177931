WITH seen AS (
    SELECT DISTINCT [user_pseudo_id] AS visitor, date_key AS seen_on FROM ({{dated_export}})
), days AS (
    SELECT unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS date_key
    FROM seen
)
SELECT date_key,
    count(DISTINCT visitor) FILTER (seen_on = date_key) AS users_1d,
    count(DISTINCT visitor) FILTER (seen_on > date_key - 7) AS users_7d,
    count(DISTINCT visitor) FILTER (seen_on > date_key - 14) AS users_14d,
    count(DISTINCT visitor) AS users_28d,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM days LEFT JOIN seen ON seen_on BETWEEN date_key - 27 AND date_key
GROUP BY date_key
