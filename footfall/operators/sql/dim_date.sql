SELECT *, coalesce(date_key IN (SELECT date_key FROM ({{visits}})), false) AS is_active
FROM ({{calendar}})
