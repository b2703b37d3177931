SELECT * EXCLUDE (event_timestamp) FROM (
    SELECT DISTINCT ON (device_key) device_key, event_timestamp,
        device_category, mobile_brand_name, mobile_model_name, mobile_marketing_name,
        operating_system, operating_system_version, language, is_limited_ad_tracking,
        browser, browser_version
    FROM ({{flat_events}})
    ORDER BY ALL DESC NULLS LAST
)
