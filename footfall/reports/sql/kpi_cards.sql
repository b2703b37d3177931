WITH measured AS (
    SELECT is_current, available, {{measures}}
    FROM ({{compared_activity}})
    GROUP BY GROUPING SETS ((is_current, available), ())
)
SELECT kpi_order, kpi, {{both_values}}, {{change_pct}},
    CASE sign(change_pct) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' ELSE 'n/a' END
        AS direction
FROM (SELECT *, {{kpi_rows}} FROM measured)
GROUP BY kpi_order, kpi
