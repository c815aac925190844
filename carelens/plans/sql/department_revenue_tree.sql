WITH d AS (
    SELECT department AS node, 'Departments' AS parent, coalesce(sum(revenue), 0.0) AS revenue,
           100.0 * count(*) FILTER (WHERE attended) / count(*) AS attendance_pct
    FROM visits WHERE department IS NOT NULL GROUP BY department
)
SELECT * FROM d
UNION ALL
SELECT 'Departments', NULL, coalesce(sum(revenue), 0.0),
       sum(revenue * attendance_pct) / nullif(sum(revenue), 0)
FROM d
