-- The activity of the default period and of its comparison window.
SELECT a.*, date_key >= period_start AS is_current, available
FROM ({{activity}}) a
JOIN ({{report_period}}) ON date_key BETWEEN comparison_start AND period_end
