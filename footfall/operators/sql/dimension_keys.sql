SELECT device_key, geo_key, traffic_source_key, app_info_key, count(*) AS events
FROM ({{flat_events}})
GROUP BY ALL
