SELECT row_number() OVER (ORDER BY row_count DESC, event_id NULLS FIRST) AS position, *,
    count(*) OVER () AS duplicated_ids
FROM (
    SELECT event_id, count(*) AS row_count, count(DISTINCT e) AS distinct_rows
    FROM legacy_events e GROUP BY event_id HAVING row_count > 1
)
QUALIFY position <= 10
