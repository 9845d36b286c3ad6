WITH latest_health_rating AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, MEDICAL_HEALTH DESC NULLS LAST, MENTAL_HEALTH DESC NULLS LAST, OVERALL_HEALTH DESC NULLS LAST) AS _rn FROM health_rating WHERE participant_id IS NOT NULL) WHERE _rn = 1)
SELECT participant_id, CASE WHEN (CASE WHEN isnan(MEDICAL_HEALTH) OR MEDICAL_HEALTH = -999 THEN NULL ELSE MEDICAL_HEALTH END) < 30 THEN 'poor' WHEN (CASE WHEN isnan(MEDICAL_HEALTH) OR MEDICAL_HEALTH = -999 THEN NULL ELSE MEDICAL_HEALTH END) < 60 THEN 'fair' WHEN (CASE WHEN isnan(MEDICAL_HEALTH) OR MEDICAL_HEALTH = -999 THEN NULL ELSE MEDICAL_HEALTH END) <= 100 THEN 'good' END AS MEDICAL_HEALTH, CASE WHEN (CASE WHEN isnan(MENTAL_HEALTH) OR MENTAL_HEALTH = -999 THEN NULL ELSE MENTAL_HEALTH END) < 30 THEN 'poor' WHEN (CASE WHEN isnan(MENTAL_HEALTH) OR MENTAL_HEALTH = -999 THEN NULL ELSE MENTAL_HEALTH END) < 60 THEN 'fair' WHEN (CASE WHEN isnan(MENTAL_HEALTH) OR MENTAL_HEALTH = -999 THEN NULL ELSE MENTAL_HEALTH END) <= 100 THEN 'good' END AS MENTAL_HEALTH, CASE WHEN (CASE WHEN isnan(OVERALL_HEALTH) OR OVERALL_HEALTH = -999 THEN NULL ELSE OVERALL_HEALTH END) < 30 THEN 'poor' WHEN (CASE WHEN isnan(OVERALL_HEALTH) OR OVERALL_HEALTH = -999 THEN NULL ELSE OVERALL_HEALTH END) < 60 THEN 'fair' WHEN (CASE WHEN isnan(OVERALL_HEALTH) OR OVERALL_HEALTH = -999 THEN NULL ELSE OVERALL_HEALTH END) <= 100 THEN 'good' END AS OVERALL_HEALTH FROM latest_health_rating
