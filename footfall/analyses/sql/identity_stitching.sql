WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT user_pseudo_id AS device, nullif(user_id, '') AS account
    FROM export_events WHERE user_pseudo_id IS NOT NULL
), reachable AS (
    SELECT device AS user_key, device FROM sign_ins
    UNION
    SELECT user_key, other.device
    FROM reachable JOIN sign_ins own USING (device) JOIN sign_ins other USING (account)
)
SELECT user_key, min(device) AS person_key, count(DISTINCT device) AS devices,
    count(DISTINCT account) AS accounts
FROM reachable JOIN sign_ins USING (device)
GROUP BY user_key
