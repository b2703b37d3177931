SELECT kpi, source,
    dense_rank() OVER (PARTITION BY kpi ORDER BY abs(change_abs) DESC) AS mover_rank,
    change_abs, change_pct, change_pct IS NULL AS is_new,
    abs(change_abs) / max(abs(change_abs)) OVER (PARTITION BY kpi) AS size_ratio
FROM ({{period_change_by_source}})
WHERE change_abs <> 0 AND (SELECT available FROM ({{report_period}}))
QUALIFY mover_rank <= 5
