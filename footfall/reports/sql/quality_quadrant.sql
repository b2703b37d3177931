SELECT source, quality_rank,
    round((100 * session_share / x_max)::DECIMAL(38, 9), 1)::DOUBLE AS x,
    round((100 * one.ecvr / y_max)::DECIMAL(38, 9), 1)::DOUBLE AS y,
    least(100 * (1 / sources) / x_max, 100) AS x_threshold,
    least(100 * coalesce(bench.ecvr, 0) / y_max, 100) AS y_threshold,
    bench.sessions AS bench_sessions, bench.engagement_rate AS bench_engagement_rate,
    bench.ecvr AS bench_ecvr, bench.revenue_per_user AS bench_revenue_per_user
FROM (
    SELECT *, greatest(1.15 * max(session_share) OVER (), 0.01) AS x_max,
        greatest(1.15 * max(ecvr) OVER (), 0.001) AS y_max
    FROM ({{active_sources}})
) one
JOIN ({{quality_benchmark}}) bench ON quality_rank <= 6
