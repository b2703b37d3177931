WITH touches AS (
    SELECT DISTINCT user_pseudo_id AS visitor, event_timestamp AS touched_at,
        [p.value FOR p IN event_params IF p.key = 'source'][1].string_value AS touch
    FROM export_events WHERE touch <> ''
), purchases AS (
    SELECT row_number() OVER () AS event, user_pseudo_id, event_timestamp,
        coalesce(ecommerce.purchase_revenue_in_usd, 0) AS amount
    FROM export_events WHERE event_name = 'purchase'
), credits AS (
    SELECT coalesce(touch, '(direct)') AS source, amount,
        (row_number() OVER (PARTITION BY event ORDER BY touched_at, touch) = 1)::DOUBLE
            AS first_touch,
        (row_number() OVER (PARTITION BY event ORDER BY touched_at DESC, touch DESC) = 1)::DOUBLE
            AS last_touch,
        1 / count(*) OVER (PARTITION BY event) AS linear
    FROM purchases LEFT JOIN touches ON visitor = user_pseudo_id
        AND touched_at BETWEEN event_timestamp - 30 * 86400000000 AND event_timestamp
)
SELECT model, source, fsum(credit) AS purchases, fsum(credit * amount) AS revenue_usd
FROM credits UNPIVOT (credit FOR model IN (first_touch, last_touch, linear))
WHERE credit > 0
GROUP BY model, source
