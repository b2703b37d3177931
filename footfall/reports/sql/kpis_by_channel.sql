SELECT channel, device_category, {{measures}}
FROM ({{classified_activity}})
GROUP BY channel, device_category
