WITH ratings AS (SELECT participant_id, CASE WHEN isnan(MEDICAL_HEALTH) OR MEDICAL_HEALTH = -999 THEN NULL ELSE MEDICAL_HEALTH END AS MEDICAL_HEALTH, CASE WHEN isnan(MENTAL_HEALTH) OR MENTAL_HEALTH = -999 THEN NULL ELSE MENTAL_HEALTH END AS MENTAL_HEALTH, CASE WHEN isnan(OVERALL_HEALTH) OR OVERALL_HEALTH = -999 THEN NULL ELSE OVERALL_HEALTH END AS OVERALL_HEALTH FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, MEDICAL_HEALTH DESC NULLS LAST, MENTAL_HEALTH DESC NULLS LAST, OVERALL_HEALTH DESC NULLS LAST) AS _rn FROM health_rating WHERE participant_id IS NOT NULL) WHERE _rn = 1))
SELECT participant_id, MEDICAL_HEALTH + sqrt(-2 * ln(((('0x' || substr(md5('42|MEDICAL_HEALTH|1|' || participant_id || '|1'), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496))) * cos(2 * pi() * ((('0x' || substr(md5('42|MEDICAL_HEALTH|1|' || participant_id || '|2'), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496)) AS MEDICAL_HEALTH, MENTAL_HEALTH, OVERALL_HEALTH FROM ratings
