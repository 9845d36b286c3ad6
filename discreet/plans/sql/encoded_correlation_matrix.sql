-- uses screening
, m_MEDICAL_HEALTH AS (SELECT v, row_number() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT MEDICAL_HEALTH AS v, min(participant_id) AS first_id FROM screening GROUP BY MEDICAL_HEALTH)),
m_MENTAL_HEALTH AS (SELECT v, row_number() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT MENTAL_HEALTH AS v, min(participant_id) AS first_id FROM screening GROUP BY MENTAL_HEALTH)),
m_OVERALL_HEALTH AS (SELECT v, row_number() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT OVERALL_HEALTH AS v, min(participant_id) AS first_id FROM screening GROUP BY OVERALL_HEALTH)),
m_whodas_avg_score AS (SELECT v, row_number() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT whodas_avg_score AS v, min(participant_id) AS first_id FROM screening GROUP BY whodas_avg_score)),
m_AGE AS (SELECT v, row_number() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT AGE AS v, min(participant_id) AS first_id FROM screening GROUP BY AGE)),
m_EDUCATION AS (SELECT v, row_number() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT EDUCATION AS v, min(participant_id) AS first_id FROM screening GROUP BY EDUCATION)),
m_MARITAL_STATUS AS (SELECT v, row_number() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT MARITAL_STATUS AS v, min(participant_id) AS first_id FROM screening GROUP BY MARITAL_STATUS)),
m_EMPLOYMENT AS (SELECT v, row_number() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT EMPLOYMENT AS v, min(participant_id) AS first_id FROM screening GROUP BY EMPLOYMENT)),
m_handedness AS (SELECT v, row_number() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT handedness AS v, min(participant_id) AS first_id FROM screening GROUP BY handedness)),
enc AS (SELECT screening.participant_id, CAST(screening.Audit_Category AS DOUBLE) AS Audit_Category, CAST(screening.nimh_rv_clinhx_07 AS DOUBLE) AS nimh_rv_clinhx_07, CAST(screening.nimh_rv_clinhx_08 AS DOUBLE) AS nimh_rv_clinhx_08, CAST(screening.nimh_rv_clinhx_09 AS DOUBLE) AS nimh_rv_clinhx_09, CAST(screening.nimh_rv_clinhx_10 AS DOUBLE) AS nimh_rv_clinhx_10, CAST(screening.nimh_rv_clinhx_11 AS DOUBLE) AS nimh_rv_clinhx_11, CAST(screening.nimh_rv_clinhx_12 AS DOUBLE) AS nimh_rv_clinhx_12, CAST(screening.nimh_rv_clinhx_13 AS DOUBLE) AS nimh_rv_clinhx_13, CAST(screening.nimh_rv_clinhx_14 AS DOUBLE) AS nimh_rv_clinhx_14, CAST(screening.nimh_rv_clinhx_15 AS DOUBLE) AS nimh_rv_clinhx_15, CAST(screening.nimh_rv_clinhx_16 AS DOUBLE) AS nimh_rv_clinhx_16, CAST(screening.nimh_rv_clinhx_17 AS DOUBLE) AS nimh_rv_clinhx_17, CAST(screening.nimh_rv_clinhx_18 AS DOUBLE) AS nimh_rv_clinhx_18, CAST(screening.nimh_rv_clinhx_19 AS DOUBLE) AS nimh_rv_clinhx_19, CAST(screening.nimh_rv_clinhx_20 AS DOUBLE) AS nimh_rv_clinhx_20, CAST(screening.nimh_rv_clinhx_21 AS DOUBLE) AS nimh_rv_clinhx_21, CAST(screening.nimh_rv_clinhx_22 AS DOUBLE) AS nimh_rv_clinhx_22, CAST(screening.nimh_rv_clinhx_24 AS DOUBLE) AS nimh_rv_clinhx_24, CAST(screening.CLIN_HX_STOMACH AS DOUBLE) AS CLIN_HX_STOMACH, CAST(screening.DIET_RATING AS DOUBLE) AS DIET_RATING, CAST(screening.DIET_FRUIT_VEG_SERVINGS AS DOUBLE) AS DIET_FRUIT_VEG_SERVINGS, CAST(screening.PHYSICAL_ACTIVITY_LEVEL AS DOUBLE) AS PHYSICAL_ACTIVITY_LEVEL, CAST(screening.PHYSICAL_ACTIVITY_BREATHING AS DOUBLE) AS PHYSICAL_ACTIVITY_BREATHING, CAST(screening.smoking AS DOUBLE) AS smoking, CAST(screening.depressive_indication AS DOUBLE) AS depressive_indication, CAST(screening.anger_indication AS DOUBLE) AS anger_indication, CAST(screening.mania_indication AS DOUBLE) AS mania_indication, CAST(screening.anxiety_indication AS DOUBLE) AS anxiety_indication, CAST(screening.somatic_symptoms AS DOUBLE) AS somatic_symptoms, CAST(screening.psychosis_indication AS DOUBLE) AS psychosis_indication, CAST(screening.sleep_indication AS DOUBLE) AS sleep_indication, CAST(screening.memory_indication AS DOUBLE) AS memory_indication, CAST(screening.ocd_indication AS DOUBLE) AS ocd_indication, CAST(screening.dissociation AS DOUBLE) AS dissociation, CAST(m_MEDICAL_HEALTH.code AS DOUBLE) AS MEDICAL_HEALTH, CAST(m_MENTAL_HEALTH.code AS DOUBLE) AS MENTAL_HEALTH, CAST(m_OVERALL_HEALTH.code AS DOUBLE) AS OVERALL_HEALTH, CAST(m_whodas_avg_score.code AS DOUBLE) AS whodas_avg_score, CAST(m_AGE.code AS DOUBLE) AS AGE, CAST(screening.GENDER AS DOUBLE) AS GENDER, CAST(screening.RACE_1 AS DOUBLE) AS RACE_1, CAST(m_EDUCATION.code AS DOUBLE) AS EDUCATION, CAST(m_MARITAL_STATUS.code AS DOUBLE) AS MARITAL_STATUS, CAST(m_EMPLOYMENT.code AS DOUBLE) AS EMPLOYMENT, CAST(screening.BILINGUAL AS DOUBLE) AS BILINGUAL, CAST(m_handedness.code AS DOUBLE) AS handedness FROM screening
LEFT JOIN m_MEDICAL_HEALTH ON screening.MEDICAL_HEALTH IS NOT DISTINCT FROM m_MEDICAL_HEALTH.v
LEFT JOIN m_MENTAL_HEALTH ON screening.MENTAL_HEALTH IS NOT DISTINCT FROM m_MENTAL_HEALTH.v
LEFT JOIN m_OVERALL_HEALTH ON screening.OVERALL_HEALTH IS NOT DISTINCT FROM m_OVERALL_HEALTH.v
LEFT JOIN m_whodas_avg_score ON screening.whodas_avg_score IS NOT DISTINCT FROM m_whodas_avg_score.v
LEFT JOIN m_AGE ON screening.AGE IS NOT DISTINCT FROM m_AGE.v
LEFT JOIN m_EDUCATION ON screening.EDUCATION IS NOT DISTINCT FROM m_EDUCATION.v
LEFT JOIN m_MARITAL_STATUS ON screening.MARITAL_STATUS IS NOT DISTINCT FROM m_MARITAL_STATUS.v
LEFT JOIN m_EMPLOYMENT ON screening.EMPLOYMENT IS NOT DISTINCT FROM m_EMPLOYMENT.v
LEFT JOIN m_handedness ON screening.handedness IS NOT DISTINCT FROM m_handedness.v),
long AS (UNPIVOT enc ON Audit_Category, nimh_rv_clinhx_07, nimh_rv_clinhx_08, nimh_rv_clinhx_09, nimh_rv_clinhx_10, nimh_rv_clinhx_11, nimh_rv_clinhx_12, nimh_rv_clinhx_13, nimh_rv_clinhx_14, nimh_rv_clinhx_15, nimh_rv_clinhx_16, nimh_rv_clinhx_17, nimh_rv_clinhx_18, nimh_rv_clinhx_19, nimh_rv_clinhx_20, nimh_rv_clinhx_21, nimh_rv_clinhx_22, nimh_rv_clinhx_24, CLIN_HX_STOMACH, DIET_RATING, DIET_FRUIT_VEG_SERVINGS, PHYSICAL_ACTIVITY_LEVEL, PHYSICAL_ACTIVITY_BREATHING, smoking, depressive_indication, anger_indication, mania_indication, anxiety_indication, somatic_symptoms, psychosis_indication, sleep_indication, memory_indication, ocd_indication, dissociation, MEDICAL_HEALTH, MENTAL_HEALTH, OVERALL_HEALTH, whodas_avg_score, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness INTO NAME col VALUE val),
pairs AS (SELECT a.col AS col_a, b.col AS col_b, count(*) AS n, corr(a.val, b.val) AS r
          FROM long a JOIN long b ON a.participant_id = b.participant_id GROUP BY 1, 2),
names AS (SELECT * FROM (VALUES ('Audit_Category'), ('nimh_rv_clinhx_07'), ('nimh_rv_clinhx_08'), ('nimh_rv_clinhx_09'), ('nimh_rv_clinhx_10'), ('nimh_rv_clinhx_11'), ('nimh_rv_clinhx_12'), ('nimh_rv_clinhx_13'), ('nimh_rv_clinhx_14'), ('nimh_rv_clinhx_15'), ('nimh_rv_clinhx_16'), ('nimh_rv_clinhx_17'), ('nimh_rv_clinhx_18'), ('nimh_rv_clinhx_19'), ('nimh_rv_clinhx_20'), ('nimh_rv_clinhx_21'), ('nimh_rv_clinhx_22'), ('nimh_rv_clinhx_24'), ('CLIN_HX_STOMACH'), ('DIET_RATING'), ('DIET_FRUIT_VEG_SERVINGS'), ('PHYSICAL_ACTIVITY_LEVEL'), ('PHYSICAL_ACTIVITY_BREATHING'), ('smoking'), ('depressive_indication'), ('anger_indication'), ('mania_indication'), ('anxiety_indication'), ('somatic_symptoms'), ('psychosis_indication'), ('sleep_indication'), ('memory_indication'), ('ocd_indication'), ('dissociation'), ('MEDICAL_HEALTH'), ('MENTAL_HEALTH'), ('OVERALL_HEALTH'), ('whodas_avg_score'), ('AGE'), ('GENDER'), ('RACE_1'), ('EDUCATION'), ('MARITAL_STATUS'), ('EMPLOYMENT'), ('BILINGUAL'), ('handedness')) t(col))
SELECT x.col AS col_a, y.col AS col_b,
       CASE WHEN p.n >= 2 AND NOT isnan(p.r) THEN p.r END AS r
FROM names x CROSS JOIN names y LEFT JOIN pairs p ON p.col_a = x.col AND p.col_b = y.col
