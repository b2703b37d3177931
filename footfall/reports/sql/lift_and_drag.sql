WITH cards AS ({{kpi_cards}}), explained AS (
    SELECT kpi,
        round((coalesce(c.current_value, 0) - coalesce(c.previous_value, 0))
            * if(kpi = 'ECVR', 100, 1), 9) AS total_change,
        c.change_pct AS total_change_pct,
        first(source ORDER BY change_abs DESC, source DESC) FILTER (change_abs > 0) AS lift_source,
        max(change_abs) FILTER (change_abs > 0) AS lift_change,
        first(source ORDER BY change_abs, source DESC) FILTER (change_abs < 0) AS drag_source,
        min(change_abs) FILTER (change_abs < 0) AS drag_change
    FROM cards c JOIN ({{period_change_by_source}}) USING (kpi)
    WHERE (SELECT available FROM ({{report_period}}))
    GROUP BY ALL
)
SELECT kpi, explained.* EXCLUDE (kpi) FROM cards LEFT JOIN explained USING (kpi)
