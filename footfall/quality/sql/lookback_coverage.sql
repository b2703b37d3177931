WITH arrivals AS (
    SELECT strptime(shard, '%Y%m%d')::DATE AS shard_date,
        make_timestamp(event_timestamp + coalesce(event_server_timestamp_offset, 0))
            AT TIME ZONE 'UTC' AS arrived_at
    FROM export_events WHERE event_timestamp IS NOT NULL
), covered AS (
    SELECT shard_date, count(run_id) AS runs, max(started_at) AS last_run_at
    FROM (SELECT DISTINCT shard_date FROM arrivals)
    LEFT JOIN refresh_runs ON succeeded
        AND (started_at AT TIME ZONE 'America/Los_Angeles')::DATE - shard_date
            BETWEEN 1 AND lookback_days
    GROUP BY shard_date
)
SELECT shard_date, count(*) AS events, runs, last_run_at,
    count(*) FILTER (runs = 0 OR arrived_at > last_run_at) AS missed_events,
    greatest(max((arrived_at AT TIME ZONE 'America/Los_Angeles')::DATE - shard_date) + 1, 1)
        AS lookback_needed
FROM arrivals JOIN covered USING (shard_date)
GROUP BY shard_date, runs, last_run_at
