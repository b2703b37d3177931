SELECT channel, is_weekend, {{measures}}
FROM ({{classified_activity}}) LEFT JOIN ({{calendar}}) USING (date_key)
WHERE device_category IN ('mobile', 'tablet')
GROUP BY channel, is_weekend
