SELECT user_pseudo_id, event_name, event_timestamp, {{standard_params}},
    search_term: [p.value FOR p IN event_params IF p.key = 'search_term'][1].string_value,
    percent_scrolled: [p.value FOR p IN event_params IF p.key = 'percent_scrolled'][1].int_value,
    load_seconds: [p.value FOR p IN event_params IF p.key = 'load_seconds'][1].float_value,
    "value": [p.value FOR p IN event_params IF p.key = 'value'][1].double_value
FROM export_events
