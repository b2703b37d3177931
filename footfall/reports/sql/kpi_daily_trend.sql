SELECT kpi, date_key, value, period_start IS NOT NULL AS in_period
FROM (
    SELECT date_key, {{kpi_rows}}
    FROM (
        SELECT date_key, {{measures}}
        FROM ({{activity}}) WHERE date_key IS NOT NULL GROUP BY date_key
    )
)
LEFT JOIN ({{report_period}}) ON date_key BETWEEN period_start AND period_end
