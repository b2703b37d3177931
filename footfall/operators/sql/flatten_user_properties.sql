SELECT * RENAME (user_pseudo_id AS user_key, key AS property_key)
FROM (
    SELECT user_pseudo_id, date_key, unnest(user_properties, recursive := true)
    FROM ({{dated_export}})
)
