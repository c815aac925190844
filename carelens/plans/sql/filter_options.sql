WITH opts AS (
    SELECT DISTINCT 'year' AS option, CAST(year AS VARCHAR) AS value, year AS num FROM visits WHERE year IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'city', city, NULL FROM visits WHERE city IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'department', department, NULL FROM visits WHERE department IS NOT NULL
)
SELECT option, value, CAST(row_number() OVER (PARTITION BY option ORDER BY num, value) AS INTEGER) AS position
FROM opts
