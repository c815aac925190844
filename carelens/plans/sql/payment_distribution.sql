SELECT payment_status, fees, fees / nullif(sum(fees) OVER (), 0) AS share FROM (
    SELECT payment_status, coalesce(sum(session_fee), 0.0) AS fees
    FROM visits WHERE payment_status IS NOT NULL GROUP BY payment_status
)
