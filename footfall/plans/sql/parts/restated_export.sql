-- The export once the restated window has replaced its shards.
SELECT * FROM export_events WHERE shard NOT BETWEEN '20250106' AND '20250110'
UNION ALL BY NAME
SELECT * FROM export_restated WHERE shard BETWEEN '20250106' AND '20250110'
