WITH days AS (
    SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE AS day
    FROM legacy_events
), counted AS (
    SELECT day AS date_key,
        (SELECT count(*) FROM export_events WHERE shard = strftime(day, '%Y%m%d')) AS source_rows,
        (SELECT count(*) FROM legacy_events e WHERE e.date_key = day) AS stored_rows
    FROM days
)
SELECT *, stored_rows - source_rows AS difference,
    if(stored_rows = 0, 'missing', ['short', 'ok', 'surplus'][sign(difference) + 2]) AS status
FROM counted
