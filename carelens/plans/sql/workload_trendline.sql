WITH tp AS (
    SELECT therapist_name, count(patient_id)::DOUBLE AS x, avg(satisfaction_score) AS y
    FROM visits WHERE therapist_name IS NOT NULL GROUP BY therapist_name
),
pts AS (
    SELECT *, CASE WHEN y > 0 AND y <= 3.5 THEN 'Needs Improvement'
                   WHEN y > 3.5 AND y <= 4.2 THEN 'Medium'
                   WHEN y > 4.2 AND y <= 5 THEN 'High' END AS band
    FROM tp
),
fit AS (
    SELECT band, count(*) AS n, covar_pop(y, x) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
           avg(x) AS mx, avg(y) AS my
    FROM pts WHERE band IS NOT NULL AND y IS NOT NULL GROUP BY band
)
SELECT band AS Performance_Band, n AS n_points,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN (cxy * cxy) / (vx * vy) END AS r2
FROM fit
