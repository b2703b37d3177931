SELECT kpi, source, current_value, previous_value, variance,
    CASE WHEN variance >= 0 THEN 'up' WHEN variance < 0 THEN 'down' END AS direction,
    current_value / largest AS current_ratio, previous_value / largest AS previous_ratio,
    variance / widest AS variance_ratio
FROM (
    SELECT *,
        if(current_value IS NOT NULL AND (SELECT available FROM ({{report_period}})), change_abs,
            NULL)
            AS variance,
        nullif(max(greatest(current_value, previous_value)) OVER (PARTITION BY kpi), 0) AS largest,
        nullif(max(abs(change_abs)) OVER (PARTITION BY kpi), 0) AS widest
    FROM ({{period_change_by_source}})
)
