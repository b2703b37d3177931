-- The export rows whose shard lies within the range of all event dates.
SELECT * FROM export_events
WHERE strptime(shard, '%Y%m%d') BETWEEN (SELECT min(date_key) FROM ({{dated_export}}))
    AND (SELECT max(date_key) FROM ({{dated_export}}))
