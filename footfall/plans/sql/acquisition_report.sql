SELECT 'cards' AS visual, kpi AS label, current_value AS value, change_pct AS second_value,
    direction AS status
FROM ({{kpi_cards}})
UNION ALL
SELECT 'trend', date_key::VARCHAR, value, NULL, NULL
FROM ({{kpi_daily_trend}}) WHERE kpi = 'Total users' AND in_period
UNION ALL
SELECT 'variance', source, current_value, variance, direction
FROM ({{kpi_variance_table}}) WHERE kpi = 'Total users'
UNION ALL SELECT 'quality', source, session_share, ecvr, verdict FROM ({{channel_quality}})
UNION ALL SELECT 'quadrant', source, x, y, NULL FROM ({{quality_quadrant}})
