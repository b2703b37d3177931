SELECT sessions, engagement_rate, ecvr, revenue_per_user
FROM (SELECT {{measures}} FROM ({{compared_activity}}) WHERE is_current)
