WITH entries AS (
    SELECT event_name, event, named_events, unnest(event_params, recursive := true)
    FROM (
        SELECT *, row_number() OVER () AS event,
            count(*) OVER (PARTITION BY event_name) AS named_events
        FROM export_events
    )
)
SELECT event_name, key AS param_key, count(*) AS entries, count(DISTINCT event) AS events,
    events / max(named_events) AS coverage,
    count(string_value) AS string_values, count(int_value) AS int_values,
    count(float_value) AS float_values, count(double_value) AS double_values,
    count(*) - count(coalesce(length(string_value), int_value, float_value, double_value))
        AS empty_values
FROM entries
GROUP BY event_name, key
