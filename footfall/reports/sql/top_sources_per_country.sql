SELECT *, rank() OVER by_size AS sessions_rank, dense_rank() OVER by_size AS sessions_dense_rank,
    sessions / sum(sessions) OVER (PARTITION BY country) AS share,
    sessions / max(sessions) OVER (PARTITION BY country) AS ratio_to_leader
FROM (SELECT country, source, count(*) AS sessions FROM ({{visits}}) GROUP BY ALL)
WINDOW by_size AS (PARTITION BY country ORDER BY sessions DESC)
QUALIFY sessions_rank <= 3
