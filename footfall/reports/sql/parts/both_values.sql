max(value) FILTER (is_current) AS current_value,
max(value) FILTER (available AND NOT is_current) AS previous_value
