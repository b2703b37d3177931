CASE WHEN sessions < 100 THEN 'Low data'
    WHEN is_big THEN if(converts, 'Scale', 'Fix funnel')
    ELSE if(converts, 'Hidden gem', 'Monitor') END AS verdict
