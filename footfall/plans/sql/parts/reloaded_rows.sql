-- The rows stored once the restated window has been loaded as well.
SELECT * FROM ({{restated_export}}) WHERE event_date = shard
