WITH traffic AS (
    SELECT lower(coalesce(traffic_source.source, '')) AS source,
        lower(coalesce(traffic_source.medium, '')) AS medium,
        lower(coalesce(traffic_source.name, '')) AS campaign,
        count(*) AS events
    FROM export_events GROUP BY ALL
), hosts AS (
    SELECT category, unnest(CASE
        WHEN category = 'social' THEN ['', 'www.', 'm.', 'l.', 'lm.']
        WHEN category IN ('video', 'shopping') THEN ['', 'www.', 'm.']
        ELSE [''] END) || lower(site) AS host
    FROM source_sites
), listed AS (
    SELECT source, medium, campaign, events, list(coalesce(category, '')) AS categories
    FROM traffic LEFT JOIN hosts ON source = host OR (
        category <> 'social_alias' AND starts_with(source, host || '.')
        AND regexp_full_match(source[length(host) + 2:], '[a-z.]+'))
    GROUP BY ALL
)
SELECT source, medium, campaign,
    contains(medium, 'cp') OR medium IN ('ppc', 'retargeting')
        OR starts_with(medium, 'paid') AS is_paid,
    'search' IN categories AS is_search,
    'social' IN categories OR 'social_alias' IN categories AS is_social,
    'video' IN categories AS is_video,
    'shopping' IN categories
        OR regexp_matches(campaign, 'shopping|(^|e|[^a-z])shop') AS is_shopping,
    events
FROM listed
