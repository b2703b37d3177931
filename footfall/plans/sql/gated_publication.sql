WITH original AS ({{released_model}}),
    restated AS (WITH export_events AS ({{restated_export}}) FROM ({{released_model}})),
runs AS (
    SELECT *, len(list_filter(failed_tests, lambda test: run_number = 2 OR test NOT IN (
        'fact_events_matches_source_row_count', 'event_id_unique', 'event_id_and_date_key_not_null'
    ))) AS blocking_tests
    FROM (
        SELECT 1::BIGINT AS run_number, * FROM original
        UNION ALL SELECT unnest([2, 3]), * FROM restated
    )
)
SELECT run_number, table_name, blocking_tests, blocking_tests = 0 AS published,
    coalesce(last_value(if(blocking_tests = 0, runs.row_count, NULL) IGNORE NULLS)
        OVER (PARTITION BY table_name ORDER BY run_number), 0) AS row_count
FROM runs
