SELECT referral_source, CASE WHEN attended THEN 'Attended' ELSE 'Not Attended' END AS status, count(*) AS count
FROM visits WHERE referral_source IS NOT NULL AND attended IS NOT NULL GROUP BY 1, 2
