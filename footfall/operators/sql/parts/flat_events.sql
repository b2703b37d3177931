-- The event fact without ids.
SELECT {{event_columns}} FROM ({{dated_export}}) e
