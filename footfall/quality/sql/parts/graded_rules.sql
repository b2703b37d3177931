-- One graded row per column of the relation counts.
SELECT test,
    CASE WHEN failing_rows = 0 THEN 'PASS'
        WHEN test IN ('no_missing_days', 'data_is_fresh', 'duplicate_purchase_transaction_ids')
            THEN 'WARN'
        ELSE 'FAIL' END AS status,
    failing_rows
FROM counts UNPIVOT (failing_rows FOR test IN (COLUMNS(*)))
