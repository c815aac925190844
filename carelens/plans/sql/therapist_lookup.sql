SELECT DISTINCT therapist_id, therapist_name FROM visits
