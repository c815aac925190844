SELECT Month, sum(Revenue) AS Revenue FROM master GROUP BY Month
