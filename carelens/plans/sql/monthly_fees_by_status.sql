SELECT month_num, strftime(make_date(2000, month_num, 1), '%b') AS month_name, payment_status,
       coalesce(sum(session_fee), 0.0) AS fees
FROM visits WHERE appointment_date IS NOT NULL AND payment_status IS NOT NULL
GROUP BY month_num, payment_status
