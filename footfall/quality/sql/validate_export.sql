WITH promoted AS (
    SELECT *, [
        {
            'wants_text':
                name IN ('page_location', 'page_title', 'page_referrer', 'session_engaged'),
            'found': [p.value FOR p IN event_params IF p.key = name]
        }
        FOR name IN [
            'page_location', 'page_title', 'page_referrer', 'session_engaged',
            'ga_session_id', 'ga_session_number', 'engagement_time_msec', 'entrances'
        ]
    ] AS params
    FROM ({{dated_export}})
), checked AS (
    SELECT shard, count(*) OVER (PARTITION BY shard) AS shard_rows,
        date_key IS NULL AS bad_date,
        date_key IS NOT NULL AND event_date <> shard AS misfiled,
        event_timestamp IS NULL AS no_timestamp,
        true IN [len(p.found) > 1 FOR p IN params] AS repeated_param,
        true IN [
            if(p.wants_text, p.found[1].string_value IS NULL, p.found[1].int_value IS NULL)
            AND coalesce(length(p.found[1].string_value), p.found[1].int_value,
                p.found[1].float_value, p.found[1].double_value) IS NOT NULL
            FOR p IN params
        ] AS wrong_slot
    FROM promoted
)
SELECT shard, problem, count(*) AS bad_rows, shard_rows,
    problem IN ('bad_date', 'misfiled', 'repeated_param') AS blocking
FROM checked
UNPIVOT (holds FOR problem IN (bad_date, misfiled, no_timestamp, repeated_param, wrong_slot))
WHERE holds
GROUP BY ALL
