-- Export rows with their event date parsed.
SELECT *,
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
        THEN try_strptime(event_date, '%Y%m%d')::DATE END AS date_key
FROM export_events
