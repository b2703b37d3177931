WITH events AS (FROM legacy_events), sessions AS (FROM legacy_sessions),
    devices AS (FROM legacy_devices), geos AS (FROM legacy_geos), counts AS ({{common_rules}})
{{graded_rules}}
