WITH lines AS (SELECT * FROM ({{item_lines}}) WHERE session_id IS NOT NULL AND item_id IS NOT NULL),
carted AS (
    SELECT DISTINCT user_key, session_id, item_id FROM lines WHERE event_name = 'add_to_cart'
),
abandoned AS (
    FROM carted EXCEPT SELECT user_key, session_id, item_id FROM lines WHERE event_name = 'purchase'
)
SELECT *, abandoned_sessions / carted_sessions AS abandon_rate
FROM (
    SELECT item_id, count(*) AS carted_sessions,
        (SELECT count(*) FROM abandoned a WHERE a.item_id = carted.item_id) AS abandoned_sessions
    FROM carted GROUP BY item_id
)
