SELECT grouping(device_category) = 1 AS all_devices, grouping(country) = 1 AS all_countries,
    grouping(source) = 1 AS all_sources, device_category, country, source, {{measures}}
FROM ({{activity}})
GROUP BY CUBE (device_category, country, source)
HAVING count(*) > 0
