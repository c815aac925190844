SELECT referral_source, count(*) AS count FROM visits WHERE referral_source IS NOT NULL GROUP BY 1
