SELECT year, week, revenue, avg(revenue) OVER () AS avg_weekly_revenue FROM (
    SELECT CAST(year(appointment_date) AS INTEGER) AS year, CAST(weekofyear(appointment_date) AS INTEGER) AS week,
           coalesce(sum(revenue), 0.0) AS revenue
    FROM visits WHERE appointment_date IS NOT NULL GROUP BY 1, 2
)
