SELECT later.*,
    CASE WHEN earlier.user_key IS NULL THEN 'inserted'
        WHEN later IS DISTINCT FROM earlier THEN 'updated'
        ELSE 'unchanged' END AS change_type
FROM (WITH export_events AS ({{reloaded_rows}}) SELECT * FROM ({{dim_user}})) later
LEFT JOIN (WITH export_events AS ({{loaded_rows}}) SELECT * FROM ({{dim_user}})) earlier
    ON later.user_key = earlier.user_key
