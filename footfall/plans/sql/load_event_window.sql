WITH export_events AS ({{reloaded_rows}})
SELECT * FROM ({{load_totals}})
