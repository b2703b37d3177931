WITH seen AS (
    SELECT user_key, session_id, count(*) AS n FROM legacy_events
    WHERE session_id IS NOT NULL GROUP BY ALL
), kept AS (
    SELECT user_key, session_id, count(*) AS n, sum(event_count) AS total
    FROM legacy_sessions GROUP BY ALL
)
SELECT coalesce(seen.user_key, kept.user_key) AS user_key,
    coalesce(seen.session_id, kept.session_id) AS session_id,
    coalesce(seen.n, 0) AS events, coalesce(kept.n, 0) AS session_rows,
    coalesce(total, 0)::BIGINT AS stored_events,
    CASE WHEN session_rows = 0 THEN 'missing' WHEN events = 0 THEN 'no_events'
        WHEN session_rows > 1 THEN 'split' WHEN stored_events <> events THEN 'miscounted' END
            AS problem
FROM seen FULL JOIN kept
    ON seen.user_key IS NOT DISTINCT FROM kept.user_key AND seen.session_id = kept.session_id
WHERE problem IS NOT NULL
