SELECT kpi, source, current_value, previous_value AS target, change_pct AS performance,
    coalesce(change_pct < 0, false) AS below_target,
    if(current_value / axis < 0, 0, current_value / axis) AS bar_position,
    previous_value / axis AS target_position
FROM (
    SELECT *, nullif(1.15 * max(greatest(current_value, previous_value)) OVER (PARTITION BY kpi), 0)
        AS axis
    FROM ({{period_change_by_source}})
)
WHERE current_value IS NOT NULL
