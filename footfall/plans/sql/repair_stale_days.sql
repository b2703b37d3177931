WITH earlier AS (WITH export_events AS ({{loaded_rows}}) FROM ({{flat_events}})),
later AS (WITH export_events AS ({{reloaded_rows}}) FROM ({{flat_events}})),
stale AS (
    SELECT date_key AS day FROM (FROM earlier EXCEPT ALL FROM later)
    UNION SELECT date_key FROM (FROM later EXCEPT ALL FROM earlier)
)
SELECT day AS date_key,
    (SELECT count(*) FROM earlier e WHERE e.date_key = day) AS events_before,
    count(later.date_key) AS events,
    sum(purchase_revenue_in_usd::DECIMAL(38, 6))::DOUBLE AS revenue_usd
FROM stale LEFT JOIN later ON later.date_key = day
GROUP BY day
