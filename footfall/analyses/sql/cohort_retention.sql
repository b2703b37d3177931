WITH events AS (
    SELECT *, date_trunc('week', min(date_key) OVER (PARTITION BY user_key))::DATE AS cohort_week
    FROM ({{flat_events}}) WHERE user_key IS NOT NULL AND date_key IS NOT NULL
), weeks AS (
    SELECT cohort_week, (date_key - cohort_week) // 7 AS week_number,
        count(DISTINCT user_key) AS active_users,
        coalesce(sum(purchase_revenue_in_usd::DECIMAL(38, 6)), 0) AS amount
    FROM events GROUP BY ALL
)
SELECT cohort_week, week_number, cohort_users, active_users,
    active_users / cohort_users AS retention,
    amount::DOUBLE AS revenue_usd,
    sum(amount) OVER (PARTITION BY cohort_week ORDER BY week_number) / cohort_users
        AS cumulative_revenue_per_user
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT user_key) AS cohort_users FROM events GROUP BY ALL)
    USING (cohort_week)
