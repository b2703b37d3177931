SELECT * EXCLUDE (event_timestamp) FROM (
    SELECT DISTINCT ON (geo_key) geo_key, event_timestamp,
        continent, sub_continent, country, region, city, metro
    FROM ({{flat_events}})
    ORDER BY ALL DESC NULLS LAST
)
