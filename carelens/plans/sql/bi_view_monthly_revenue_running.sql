SELECT year, month_num, revenue,
       sum(revenue) OVER (ORDER BY year, month_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM (
    SELECT year, month_num, coalesce(sum(revenue), 0.0) AS revenue
    FROM bi WHERE appointment_date IS NOT NULL GROUP BY year, month_num
)
