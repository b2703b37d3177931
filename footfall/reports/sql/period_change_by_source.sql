WITH measured AS (
    SELECT source, is_current, available, {{measures}}
    FROM ({{compared_activity}})
    GROUP BY source, is_current, available
)
SELECT kpi_order, kpi, source, {{both_values}},
    round((coalesce(current_value, 0) - coalesce(previous_value, 0)) * if(kpi = 'ECVR', 100, 1), 9)
        AS change_abs,
    CASE kpi WHEN 'ECVR' THEN 'pp' WHEN 'Purchase revenue' THEN 'usd' ELSE 'count' END AS unit,
    {{change_pct}}
FROM (SELECT *, {{kpi_rows}} FROM measured)
GROUP BY kpi_order, kpi, source
