WITH per_year AS (
    SELECT year, count(*)::DOUBLE AS appointments, coalesce(sum(revenue), 0.0) AS revenue,
           100.0 * count(*) FILTER (WHERE attended) / count(*) AS attendance_pct,
           avg(satisfaction_score) AS avg_satisfaction, avg(wait_time_days)::DOUBLE AS avg_wait
    FROM visits WHERE year IS NOT NULL GROUP BY year
),
y AS (SELECT max(year) AS y FROM per_year),
long AS (
    SELECT year, metric, value FROM per_year
    UNPIVOT (value FOR metric IN (appointments, revenue, attendance_pct, avg_satisfaction, avg_wait))
),
metrics AS (
    SELECT * FROM (VALUES ('appointments', true), ('revenue', true), ('attendance_pct', true),
                          ('avg_satisfaction', true), ('avg_wait', false)) AS m(metric, higher_better)
),
pairs AS (
    SELECT m.metric, m.higher_better, y.y AS year,
           (SELECT value FROM long WHERE long.year = y.y AND long.metric = m.metric) AS cur,
           CASE WHEN EXISTS (SELECT 1 FROM per_year WHERE per_year.year = y.y - 1)
                THEN (SELECT value FROM long WHERE long.year = y.y - 1 AND long.metric = m.metric)
                ELSE 0.0 END AS prev
    FROM metrics m, y
    WHERE y.y IS NOT NULL
)
SELECT metric, CAST(year AS INTEGER) AS year, cur AS current_value, prev AS previous_value,
       CASE WHEN prev > 0 THEN cur - prev
            WHEN metric IN ('appointments', 'revenue') THEN 0.0 END AS delta,
       CASE WHEN cur = prev THEN 'unchanged'
            WHEN cur > prev THEN CASE WHEN higher_better THEN 'better' ELSE 'worse' END
            ELSE CASE WHEN higher_better THEN 'worse' ELSE 'better' END END AS direction
FROM pairs
