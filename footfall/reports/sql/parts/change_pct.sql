(coalesce(current_value, 0) - previous_value) / nullif(previous_value, 0) AS change_pct
