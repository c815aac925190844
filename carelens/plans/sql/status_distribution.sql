SELECT Status, count(*) AS Count,
       round(CAST(100.0 * count(*) / (SELECT count(*) FROM appointments) AS DECIMAL(38, 10)), 2)::DOUBLE AS Percentage
FROM appointments GROUP BY Status
