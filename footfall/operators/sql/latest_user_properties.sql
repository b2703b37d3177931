SELECT * EXCLUDE (date_key),
    min(set_timestamp_micros) OVER (PARTITION BY user_key, property_key) AS first_set_micros
FROM ({{flatten_user_properties}})
WHERE user_key IS NOT NULL AND property_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_key, property_key
    ORDER BY set_timestamp_micros DESC, string_value DESC, int_value DESC, float_value DESC,
        double_value DESC
) = 1
