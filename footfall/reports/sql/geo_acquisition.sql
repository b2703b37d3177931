SELECT country, new_users, 100 * new_users / max(new_users) OVER () AS percent_of_leader, ecvr,
    coalesce(ecvr >= 0.01, false) AS is_good
FROM (SELECT country, {{measures}} FROM ({{compared_activity}}) WHERE is_current GROUP BY country)
WHERE new_users > 0
QUALIFY rank() OVER (ORDER BY new_users DESC) <= 6
