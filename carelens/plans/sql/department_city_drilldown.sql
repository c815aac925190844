SELECT CASE grouping(department, city) WHEN 0 THEN 'city' WHEN 1 THEN 'department' ELSE 'all' END AS level,
       department, city, count(*) AS count
FROM visits WHERE department IS NOT NULL AND city IS NOT NULL
GROUP BY ROLLUP (department, city)
