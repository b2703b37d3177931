SELECT a.*, channel
FROM ({{activity}}) a
JOIN ({{channel_groups}}) c ON c.source = lower(coalesce(a.source, ''))
    AND c.medium = lower(coalesce(a.medium, '')) AND c.campaign = lower(coalesce(a.campaign, ''))
