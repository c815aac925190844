SELECT payment_status, count(*) AS appointments FROM bi WHERE payment_status IS NOT NULL GROUP BY payment_status
