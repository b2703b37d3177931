SELECT * EXCLUDE (sources, is_big, converts), {{verdict}}
FROM (
    SELECT *, session_share >= 1 / sources AS is_big,
        ecvr >= (SELECT coalesce(ecvr, 0) FROM ({{quality_benchmark}})) AS converts
    FROM ({{active_sources}})
)
WHERE quality_rank <= 6
