WITH export_events AS ({{loaded_rows}})
SELECT * FROM ({{load_totals}})
