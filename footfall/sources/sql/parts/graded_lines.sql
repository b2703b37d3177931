-- Each raw line with its status, and its JSON document if that is 'ok'.
-- Only the top-level fields are typed here; tests with hand-made lines cover the nested ones.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM export_lines
), misfits AS (
    SELECT line_id
    FROM (SELECT line_id, key, type FROM parsed, json_each(doc)) field
    JOIN (DESCRIBE export_events) ON field.key = column_name AND column_name <> 'shard'
    WHERE type <> 'NULL' AND NOT CASE
        WHEN column_type LIKE '%[]' THEN type = 'ARRAY'
        WHEN column_type LIKE 'STRUCT%' THEN type = 'OBJECT'
        ELSE type IN (column_type, 'BIGINT', 'UBIGINT') END
)
SELECT line_id, payload,
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN line_id IN (FROM misfits) THEN 'bad_type'
        ELSE 'ok' END AS status,
    if(json_type(doc) = 'OBJECT' AND line_id NOT IN (FROM misfits), doc, NULL) AS event
FROM parsed
