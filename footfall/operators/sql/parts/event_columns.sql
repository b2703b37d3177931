date_key, event_timestamp, event_name, event_previous_timestamp, event_value_in_usd,
event_bundle_sequence_id, event_server_timestamp_offset,
user_id,
user_key: user_pseudo_id,
user_first_touch_timestamp,
user_ltv_revenue: user_ltv.revenue,
user_ltv_currency: user_ltv.currency,
unnest(privacy_info),
device_key: md5(list_transform(
    [device.category, device.mobile_brand_name, device.operating_system, device.web_info.browser],
    lambda part: coalesce(part, '')).array_to_string('|')),
geo_key: md5(list_transform([geo.continent, geo.country, geo.region, geo.city],
    lambda part: coalesce(part, '')).array_to_string('|')),
traffic_source_key: md5(list_transform(
    [e.traffic_source.medium, e.traffic_source.name, e.traffic_source.source],
    lambda part: coalesce(part, '')).array_to_string('|')),
app_info_key: md5(app_info.id || '|' || coalesce(app_info.version, '')),
device_category: device.category,
device.* EXCLUDE (category, web_info),
unnest(device.web_info),
geo.*,
app_id: app_info.id,
app_version: app_info.version,
app_info.* EXCLUDE (id, version),
traffic_medium: e.traffic_source.medium,
traffic_campaign: e.traffic_source.name,
traffic_source: e.traffic_source.source,
stream_id, platform, event_dimensions.*, ecommerce.*,
{{standard_params}}
