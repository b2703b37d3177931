SELECT grouping(source) = 1 AS is_total, source, {{measures}}
FROM ({{activity}})
GROUP BY ROLLUP (source)
