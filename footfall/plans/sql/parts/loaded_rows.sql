-- The export rows that a load of all shards keeps.
SELECT * FROM export_events WHERE event_date = shard
