SELECT grain, date_trunc(grain, date_key)::DATE AS period_start, {{measures}}
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ({{activity}}))
WHERE date_key IS NOT NULL
GROUP BY grain, period_start
