-- The quality report of the built model, without its free-text column.
WITH events AS ({{flatten_events}}), sessions AS ({{fact_sessions}}), devices AS ({{dim_device}}),
    geos AS ({{dim_geo}}), traffic AS ({{dim_traffic_source}}), users AS ({{dim_user}}),
    days AS ({{calendar}}),
    lines AS (WITH export_events AS ({{history_rows}}) FROM ({{item_lines}})),
    products AS (WITH export_events AS ({{history_rows}}) FROM ({{dim_item}})),
counts AS (
    SELECT *,
        dim_traffic_source_one_row_per_key: (SELECT count(*) - count(DISTINCT #1) FROM traffic),
        dim_item_one_row_per_key: (SELECT count(*) - count(DISTINCT #1) FROM products),
        dim_user_one_row_per_key: (SELECT count(*) - count(DISTINCT #1) FROM users),
        orphans_events_to_dim_traffic_source: (
            SELECT count(*) FROM events ANTI JOIN traffic USING (traffic_source_key)),
        orphans_events_to_dim_user:
            (SELECT count(user_key) FROM events ANTI JOIN users USING (user_key)),
        orphans_events_to_dim_date: (SELECT count(*) FROM events ANTI JOIN days USING (date_key)),
        orphans_sessions_to_dim_traffic_source: (
            SELECT count(*) FROM sessions ANTI JOIN traffic USING (traffic_source_key)),
        orphans_sessions_to_dim_user: (
            SELECT count(user_key) FROM sessions ANTI JOIN users USING (user_key)),
        orphans_sessions_to_dim_date:
            (SELECT count(*) FROM sessions ANTI JOIN days USING (date_key)),
        orphans_items_to_dim_item: (
            SELECT count(item_id) FROM lines ANTI JOIN products ON item_id = item_key)
    FROM ({{common_rules}})
)
{{graded_rules}}
