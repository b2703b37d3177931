WITH days AS (SELECT DISTINCT date_key FROM ({{visits}}))
SELECT last_day - 13 AS period_start, last_day AS period_end, 14::BIGINT AS period_days,
    (SELECT count(*) FROM days WHERE date_key > last_day - 14) AS active_days,
    last_day - 27 AS comparison_start, last_day - 14 AS comparison_end, first_data_date,
    comparison_start >= first_data_date AS available
FROM (
    SELECT max(date_key) AS last_day,
        (SELECT min(date_key) FROM ({{dated_export}})) AS first_data_date
    FROM days
)
WHERE last_day IS NOT NULL
