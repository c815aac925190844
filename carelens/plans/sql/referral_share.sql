SELECT Referral_Source, Appts, Appts::DOUBLE / nullif(sum(Appts) OVER (), 0) AS Share FROM (
    SELECT referral_source AS Referral_Source, count(patient_id) AS Appts
    FROM visits WHERE referral_source IS NOT NULL GROUP BY referral_source
)
