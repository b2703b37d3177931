SELECT user_key,
    first(user_id ORDER BY event_timestamp DESC, user_id DESC) FILTER (user_id IS NOT NULL)
        AS user_id,
    make_timestamp(min(user_first_touch_timestamp)) AT TIME ZONE 'UTC' AS first_touch_timestamp,
    min(date_key) AS first_seen_date,
    max(date_key) AS last_seen_date,
    unnest(first(
        struct_pack(user_ltv_revenue, user_ltv_currency)
        ORDER BY event_timestamp DESC, user_ltv_revenue DESC, user_ltv_currency DESC
    ))
FROM ({{flat_events}})
WHERE user_key IS NOT NULL
GROUP BY user_key
