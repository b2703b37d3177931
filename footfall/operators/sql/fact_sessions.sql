SELECT * EXCLUDE (device_category, country, source, medium, campaign) FROM ({{visits}})
