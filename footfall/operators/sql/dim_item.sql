SELECT * EXCLUDE (event_timestamp) RENAME (item_id AS item_key) FROM (
    SELECT DISTINCT ON (item_id) item_id, event_timestamp,
        item_name, item_brand, item_variant, COLUMNS('item_category.*')
    FROM ({{item_lines}})
    WHERE item_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
