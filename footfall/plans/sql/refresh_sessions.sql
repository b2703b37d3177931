WITH touched AS (
    WITH export_events AS (({{loaded_rows}}) UNION ALL BY NAME ({{reloaded_rows}}))
    SELECT user_key, session_id FROM ({{flat_events}})
    WHERE date_key BETWEEN '2025-01-06' AND '2025-01-10'
)
SELECT *, EXISTS (
    FROM touched t WHERE t.user_key IS NOT DISTINCT FROM s.user_key AND t.session_id = s.session_id
) AS rebuilt
FROM (WITH export_events AS ({{reloaded_rows}}) SELECT * FROM ({{fact_sessions}})) s
