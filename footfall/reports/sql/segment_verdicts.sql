WITH members AS (
    SELECT breakdown, member, {{measures}}
    FROM (
        SELECT *, unnest(['channel', 'campaign', 'country']) AS breakdown,
            unnest([channel, campaign, country]) AS member
        FROM ({{classified_activity}})
    )
    GROUP BY breakdown, member
), judged AS (
    SELECT *, sessions / sum(sessions) OVER (PARTITION BY breakdown) AS session_share,
        session_share >= 1 / count(*) OVER (PARTITION BY breakdown) AS is_big,
        coalesce(ecvr, 0) >= (SELECT coalesce(ecvr, 0) FROM ({{kpi_totals}})) AS converts
    FROM members WHERE sessions > 0
)
SELECT breakdown, member, sessions, session_share, coalesce(ecvr, 0) AS ecvr, {{verdict}}
FROM judged
