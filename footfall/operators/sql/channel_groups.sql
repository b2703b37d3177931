WITH rules AS (
    SELECT source, medium, campaign, [
        ('Direct', source = '(direct)' AND medium IN ('(not set)', '(none)', '')),
        ('Cross-network', campaign LIKE '%cross-network%'),
        ('Paid Shopping', is_paid AND is_shopping),
        ('Paid Search', is_paid AND is_search),
        ('Paid Social', is_paid AND is_social),
        ('Paid Video', is_paid AND is_video),
        ('Display', medium IN ('display', 'banner', 'expandable', 'interstitial', 'cpm')),
        ('Paid Other', is_paid),
        ('Organic Shopping', is_shopping),
        ('Organic Social', is_social OR medium IN (
            'social', 'social-network', 'social-media', 'sm', 'social network', 'social media')),
        ('Organic Video', is_video OR medium LIKE '%video%'),
        ('Organic Search', is_search OR medium = 'organic'),
        ('Referral', medium IN ('referral', 'app', 'link')),
        ('Email', list_has_any([source, medium], ['email', 'e-mail', 'e_mail', 'e mail'])),
        ('Affiliates', medium = 'affiliate'),
        ('Audio', medium = 'audio'),
        ('SMS', 'sms' IN (source, medium)),
        ('Mobile Push Notifications', medium LIKE '%push' OR medium LIKE '%mobile%'
            OR medium LIKE '%notification%' OR source = 'firebase'),
        ('Unassigned', true)
    ] AS in_order
    FROM ({{traffic_flags}})
)
SELECT source, medium, campaign, [rule[1] FOR rule IN in_order IF rule[2]][1] AS channel FROM rules
