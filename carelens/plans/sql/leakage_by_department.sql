SELECT department, coalesce(sum(session_fee), 0.0) AS leakage
FROM visits WHERE payment_status IN ('Pending', 'Waived') AND department IS NOT NULL
GROUP BY department
