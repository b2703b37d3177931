page_location: [p.value FOR p IN event_params IF p.key = 'page_location'][1].string_value,
page_title: [p.value FOR p IN event_params IF p.key = 'page_title'][1].string_value,
page_referrer: [p.value FOR p IN event_params IF p.key = 'page_referrer'][1].string_value,
session_id: [p.value FOR p IN event_params IF p.key = 'ga_session_id'][1].int_value,
session_number: [p.value FOR p IN event_params IF p.key = 'ga_session_number'][1].int_value,
engagement_time_msec:
    [p.value FOR p IN event_params IF p.key = 'engagement_time_msec'][1].int_value,
is_entrance: [p.value FOR p IN event_params IF p.key = 'entrances'][1].int_value,
session_engaged: [p.value FOR p IN event_params IF p.key = 'session_engaged'][1].string_value
