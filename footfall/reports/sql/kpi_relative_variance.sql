SELECT kpi, source,
    round(round(100 * (current_value - base) / nullif(base, 0), 9))::BIGINT AS change_percent,
    CASE WHEN change_percent > 100 THEN 100 WHEN change_percent < -100 THEN -100
        ELSE change_percent END
        AS capped_percent,
    coalesce(abs(change_percent) > 100, false) AS is_outlier,
    current_value > 0 AND base = 0 AS is_new
FROM (SELECT *, coalesce(previous_value, 0) AS base FROM ({{period_change_by_source}}))
WHERE current_value IS NOT NULL AND (current_value <> 0 OR base <> 0)
    AND (SELECT available FROM ({{report_period}}))
