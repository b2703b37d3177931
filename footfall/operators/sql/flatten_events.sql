SELECT event_id, {{event_columns}} FROM ({{numbered_export}}) e
