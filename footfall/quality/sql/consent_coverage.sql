SELECT platform, analytics_storage, count(*) AS events,
    count(*) - count(user_key) AS events_without_user,
    count(*) - count(session_id) AS events_without_session,
    coalesce(sum(amount), 0)::DOUBLE AS revenue_usd,
    coalesce(sum(amount) FILTER (user_key || session_id IS NULL), 0)::DOUBLE AS unplaced_revenue_usd
FROM (SELECT *, purchase_revenue_in_usd::DECIMAL(38, 6) AS amount FROM ({{flat_events}}))
GROUP BY platform, analytics_storage
