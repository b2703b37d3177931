WITH by_source AS ({{kpis_by_source}})
SELECT one.source, one.total_users / total.total_users AS user_share,
    one.new_users / total.new_users AS new_user_share,
    one.sessions / total.sessions AS session_share,
    one.purchases / total.purchases AS purchase_share,
    one.revenue / nullif(total.revenue, 0) AS revenue_share
FROM by_source one JOIN by_source total ON total.is_total > one.is_total
