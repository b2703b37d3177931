WITH activity AS (
    SELECT facts.*, nullif(device_category, '') AS device_category, nullif(country, '') AS country,
        nullif(traffic_source, '') AS source
    FROM (
        SELECT false AS is_session, COLUMNS('_key$'), event_name, purchase_revenue_in_usd
        FROM ({{flat_events}})
        UNION ALL BY NAME
        SELECT true AS is_session, COLUMNS('_key$'), is_engaged FROM ({{fact_sessions}})
    ) facts
    JOIN ({{dim_device}}) USING (device_key)
    JOIN ({{dim_geo}}) USING (geo_key)
    JOIN ({{dim_traffic_source}}) USING (traffic_source_key)
), selections AS (
    SELECT *, start_date - (end_date - start_date + 1)::INTEGER AS comparison_start,
        coalesce(comparison_start >= (SELECT min(date_key) FROM activity), false) AS available
    FROM report_selections WHERE start_date <= end_date
), selected AS (
    SELECT *, date_key >= start_date AS is_current
    FROM selections LEFT JOIN activity ON date_key BETWEEN comparison_start AND end_date
        AND (coalesce(len(device_categories), 0) = 0
            OR list_position(device_categories, device_category) > 0)
        AND (coalesce(len(countries), 0) = 0 OR list_position(countries, country) > 0)
), totals AS (
    SELECT selection_id, available, is_current, {{measures}} FROM selected GROUP BY 1, 2, 3
), sources AS (
    SELECT selection_id, available, is_current, source, {{measures}}
    FROM selected WHERE date_key IS NOT NULL GROUP BY 1, 2, 3, 4
), cards AS (
    SELECT selection_id, kpi, {{both_values}}, {{change_pct}}
    FROM (SELECT *, {{kpi_rows}} FROM totals) GROUP BY 1, 2
), variances AS (
    SELECT selection_id, source, {{both_values}},
        if(available, current_value - coalesce(previous_value, 0), NULL) AS variance
    FROM (SELECT *, total_users AS value FROM sources) GROUP BY selection_id, source, available
), judged AS (
    SELECT *, greatest(1.15 * max(share) OVER (PARTITION BY selection_id), 0.01) AS x_max,
        greatest(1.15 * max(rate) OVER (PARTITION BY selection_id), 0.001) AS y_max,
        share >= 1 / count(*) OVER (PARTITION BY selection_id) AS is_big
    FROM (
        SELECT selection_id, source, one.sessions, coalesce(one.ecvr, 0) AS rate,
            one.sessions / totals.sessions AS share, rate >= coalesce(totals.ecvr, 0) AS converts
        FROM sources one JOIN totals USING (selection_id, is_current)
        WHERE is_current AND one.sessions > 0
    )
    QUALIFY dense_rank() OVER (PARTITION BY selection_id ORDER BY sessions DESC) <= 6
)
SELECT selection_id, 'cards' AS visual, kpi AS label, current_value AS value,
    change_pct AS second_value,
    CASE sign(change_pct) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' ELSE 'n/a' END
        AS status
FROM cards
UNION ALL
SELECT selection_id, 'trend', date_key::VARCHAR, count(DISTINCT [user_key]), NULL, NULL
FROM selected WHERE is_current AND NOT is_session GROUP BY selection_id, date_key
UNION ALL
SELECT selection_id, 'variance', source, current_value, variance,
    CASE WHEN variance >= 0 THEN 'up' WHEN variance < 0 THEN 'down' END
FROM variances
UNION ALL SELECT selection_id, 'quality', source, share, rate, {{verdict}} FROM judged
UNION ALL
SELECT selection_id, 'quadrant', source, round((100 * share / x_max)::DECIMAL(38, 9), 1)::DOUBLE,
    round((100 * rate / y_max)::DECIMAL(38, 9), 1)::DOUBLE, NULL
FROM judged
