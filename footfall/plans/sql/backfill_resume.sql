WITH days AS (
    SELECT *, (date_key - (SELECT strptime(min(shard), '%Y%m%d')::DATE FROM export_events)) AS age
    FROM ({{stream_refresh_days}})
)
SELECT date_key, date_key - (age % 14)::INTEGER AS chunk_start,
    if(age < 28, 1, 2)::BIGINT AS run_number, events, distinct_ids
FROM days
