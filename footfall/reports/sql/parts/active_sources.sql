-- Every source with sessions in the default period, before any cut.
SELECT source, dense_rank() OVER (ORDER BY sessions DESC) AS quality_rank, sessions,
    sessions / sum(sessions) OVER () AS session_share, engagement_rate,
    coalesce(ecvr, 0) AS ecvr, coalesce(revenue_per_user, 0) AS revenue_per_user,
    count(*) OVER () AS sources
FROM (SELECT source, {{measures}} FROM ({{compared_activity}}) WHERE is_current GROUP BY source)
WHERE sessions > 0
