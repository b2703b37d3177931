WITH activity AS ({{activity}}), selections AS (
    SELECT *, start_date - (end_date - start_date + 1)::INTEGER AS comparison_start,
        coalesce(comparison_start >= (SELECT min(date_key) FROM activity), false) AS available
    FROM report_selections WHERE start_date <= end_date
), measured AS (
    SELECT selection_id, comparison_start, available, date_key >= start_date AS is_current,
        {{measures}}
    FROM selections LEFT JOIN activity ON date_key BETWEEN comparison_start AND end_date
        AND (coalesce(len(device_categories), 0) = 0
            OR list_position(device_categories, device_category) > 0)
        AND (coalesce(len(countries), 0) = 0 OR list_position(countries, country) > 0)
    GROUP BY selection_id, comparison_start, available, is_current
)
SELECT selection_id, kpi, comparison_start, available, {{both_values}}, {{change_pct}}
FROM (SELECT *, {{kpi_rows}} FROM measured)
GROUP BY selection_id, kpi, comparison_start, available
