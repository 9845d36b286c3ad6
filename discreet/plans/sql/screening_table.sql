WITH
p_audit AS (SELECT participant_id, Audit_Category FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, Audit_Category DESC NULLS LAST) AS _rn FROM (SELECT participant_id, submitted_at, CAST(CASE WHEN (coalesce(audit_q1, 0) + coalesce(audit_q2, 0) + coalesce(audit_q3, 0) + coalesce(audit_q4, 0) + coalesce(audit_q5, 0) + coalesce(audit_q6, 0) + coalesce(audit_q7, 0) + coalesce(audit_q8, 0) + coalesce(audit_q9, 0) + coalesce(audit_q10, 0)) BETWEEN 0 AND 7 THEN 0 WHEN (coalesce(audit_q1, 0) + coalesce(audit_q2, 0) + coalesce(audit_q3, 0) + coalesce(audit_q4, 0) + coalesce(audit_q5, 0) + coalesce(audit_q6, 0) + coalesce(audit_q7, 0) + coalesce(audit_q8, 0) + coalesce(audit_q9, 0) + coalesce(audit_q10, 0)) BETWEEN 8 AND 14 THEN 1 ELSE 3 END AS INTEGER) AS Audit_Category FROM alcohol_audit WHERE participant_id IS NOT NULL)) WHERE _rn = 1),
p_hh AS (SELECT participant_id, nimh_rv_clinhx_07, nimh_rv_clinhx_08, nimh_rv_clinhx_09, nimh_rv_clinhx_10, nimh_rv_clinhx_11, nimh_rv_clinhx_12, nimh_rv_clinhx_13, nimh_rv_clinhx_14, nimh_rv_clinhx_15, nimh_rv_clinhx_16, nimh_rv_clinhx_17, nimh_rv_clinhx_18, nimh_rv_clinhx_19, nimh_rv_clinhx_20, nimh_rv_clinhx_21, nimh_rv_clinhx_22, nimh_rv_clinhx_24, CLIN_HX_STOMACH, DIET_RATING, DIET_FRUIT_VEG_SERVINGS, PHYSICAL_ACTIVITY_LEVEL, PHYSICAL_ACTIVITY_BREATHING FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, nimh_rv_clinhx_07 DESC NULLS LAST, nimh_rv_clinhx_08 DESC NULLS LAST, nimh_rv_clinhx_09 DESC NULLS LAST, nimh_rv_clinhx_10 DESC NULLS LAST, nimh_rv_clinhx_11 DESC NULLS LAST, nimh_rv_clinhx_12 DESC NULLS LAST, nimh_rv_clinhx_13 DESC NULLS LAST, nimh_rv_clinhx_14 DESC NULLS LAST, nimh_rv_clinhx_15 DESC NULLS LAST, nimh_rv_clinhx_16 DESC NULLS LAST, nimh_rv_clinhx_17 DESC NULLS LAST, nimh_rv_clinhx_18 DESC NULLS LAST, nimh_rv_clinhx_19 DESC NULLS LAST, nimh_rv_clinhx_20 DESC NULLS LAST, nimh_rv_clinhx_21 DESC NULLS LAST, nimh_rv_clinhx_22 DESC NULLS LAST, nimh_rv_clinhx_24 DESC NULLS LAST, CLIN_HX_STOMACH DESC NULLS LAST, DIET_RATING DESC NULLS LAST, DIET_FRUIT_VEG_SERVINGS DESC NULLS LAST, PHYSICAL_ACTIVITY_LEVEL DESC NULLS LAST, PHYSICAL_ACTIVITY_BREATHING DESC NULLS LAST) AS _rn FROM (SELECT participant_id, submitted_at, CAST(CASE WHEN nullif(nimh_rv_clinhx_07, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_07, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_07, -999) END AS INTEGER) AS nimh_rv_clinhx_07, CAST(CASE WHEN nullif(nimh_rv_clinhx_08, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_08, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_08, -999) END AS INTEGER) AS nimh_rv_clinhx_08, CAST(CASE WHEN nullif(nimh_rv_clinhx_09, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_09, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_09, -999) END AS INTEGER) AS nimh_rv_clinhx_09, CAST(CASE WHEN nullif(nimh_rv_clinhx_10, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_10, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_10, -999) END AS INTEGER) AS nimh_rv_clinhx_10, CAST(CASE WHEN nullif(nimh_rv_clinhx_11, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_11, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_11, -999) END AS INTEGER) AS nimh_rv_clinhx_11, CAST(CASE WHEN nullif(nimh_rv_clinhx_12, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_12, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_12, -999) END AS INTEGER) AS nimh_rv_clinhx_12, CAST(CASE WHEN nullif(nimh_rv_clinhx_13, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_13, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_13, -999) END AS INTEGER) AS nimh_rv_clinhx_13, CAST(CASE WHEN nullif(nimh_rv_clinhx_14, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_14, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_14, -999) END AS INTEGER) AS nimh_rv_clinhx_14, CAST(CASE WHEN nullif(nimh_rv_clinhx_15, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_15, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_15, -999) END AS INTEGER) AS nimh_rv_clinhx_15, CAST(CASE WHEN nullif(nimh_rv_clinhx_16, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_16, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_16, -999) END AS INTEGER) AS nimh_rv_clinhx_16, CAST(CASE WHEN nullif(nimh_rv_clinhx_17, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_17, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_17, -999) END AS INTEGER) AS nimh_rv_clinhx_17, CAST(CASE WHEN nullif(nimh_rv_clinhx_18, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_18, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_18, -999) END AS INTEGER) AS nimh_rv_clinhx_18, CAST(CASE WHEN nullif(nimh_rv_clinhx_19, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_19, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_19, -999) END AS INTEGER) AS nimh_rv_clinhx_19, CAST(CASE WHEN nullif(nimh_rv_clinhx_20, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_20, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_20, -999) END AS INTEGER) AS nimh_rv_clinhx_20, CAST(CASE WHEN nullif(nimh_rv_clinhx_21, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_21, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_21, -999) END AS INTEGER) AS nimh_rv_clinhx_21, CAST(CASE WHEN nullif(nimh_rv_clinhx_22, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_22, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_22, -999) END AS INTEGER) AS nimh_rv_clinhx_22, CAST(CASE WHEN nullif(nimh_rv_clinhx_24, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_24, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_24, -999) END AS INTEGER) AS nimh_rv_clinhx_24, CAST(CASE WHEN nullif(CLIN_HX_STOMACH, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(CLIN_HX_STOMACH, -999) = 6 THEN 0 ELSE nullif(CLIN_HX_STOMACH, -999) END AS INTEGER) AS CLIN_HX_STOMACH, nullif(DIET_RATING, -999) AS DIET_RATING, nullif(DIET_FRUIT_VEG_SERVINGS, -999) AS DIET_FRUIT_VEG_SERVINGS, nullif(PHYSICAL_ACTIVITY_LEVEL, -999) AS PHYSICAL_ACTIVITY_LEVEL, nullif(PHYSICAL_ACTIVITY_BREATHING, -999) AS PHYSICAL_ACTIVITY_BREATHING FROM health_history WHERE participant_id IS NOT NULL)) WHERE _rn = 1),
p_mh AS (SELECT participant_id, smoking, depressive_indication, anger_indication, mania_indication, anxiety_indication, somatic_symptoms, psychosis_indication, sleep_indication, memory_indication, ocd_indication, dissociation FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, smoking DESC NULLS LAST, depressive_indication DESC NULLS LAST, anger_indication DESC NULLS LAST, mania_indication DESC NULLS LAST, anxiety_indication DESC NULLS LAST, somatic_symptoms DESC NULLS LAST, psychosis_indication DESC NULLS LAST, sleep_indication DESC NULLS LAST, memory_indication DESC NULLS LAST, ocd_indication DESC NULLS LAST, dissociation DESC NULLS LAST) AS _rn FROM (SELECT participant_id, submitted_at, nullif(broad_psychpath22, -999) AS smoking, CAST(CASE WHEN nullif(dsm5_1_bl, -999) >= 2 OR nullif(dsm5_2_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS depressive_indication, CAST(CASE WHEN nullif(dsm5_3_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS anger_indication, CAST(CASE WHEN nullif(broad_psychpath4, -999) >= 2 OR nullif(broad_psychpath5, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS mania_indication, CAST(CASE WHEN nullif(dsm5_6_bl, -999) >= 2 OR nullif(dsm5_7_bl, -999) >= 2 OR nullif(dsm5_8_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS anxiety_indication, CAST(CASE WHEN nullif(broad_psychpath9, -999) >= 2 OR nullif(broad_psychpath10, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS somatic_symptoms, CAST(CASE WHEN nullif(dsm5_12_bl, -999) >= 1 OR nullif(dsm5_13_bl, -999) >= 1 THEN 1 ELSE 0 END AS INTEGER) AS psychosis_indication, CAST(CASE WHEN nullif(dsm5_14_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS sleep_indication, CAST(CASE WHEN nullif(dsm5_15_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS memory_indication, CAST(CASE WHEN nullif(broad_psychpath16, -999) >= 2 OR nullif(broad_psychpath17, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS ocd_indication, CAST(CASE WHEN nullif(dsm5_18_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS dissociation FROM mental_health WHERE participant_id IS NOT NULL)) WHERE _rn = 1),
p_hr AS (SELECT participant_id, MEDICAL_HEALTH, MENTAL_HEALTH, OVERALL_HEALTH FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, MEDICAL_HEALTH DESC NULLS LAST, MENTAL_HEALTH DESC NULLS LAST, OVERALL_HEALTH DESC NULLS LAST) AS _rn FROM (SELECT participant_id, submitted_at, CASE WHEN (CASE WHEN isnan(MEDICAL_HEALTH) OR MEDICAL_HEALTH = -999 THEN NULL ELSE MEDICAL_HEALTH END) < 30 THEN 'poor' WHEN (CASE WHEN isnan(MEDICAL_HEALTH) OR MEDICAL_HEALTH = -999 THEN NULL ELSE MEDICAL_HEALTH END) < 60 THEN 'fair' WHEN (CASE WHEN isnan(MEDICAL_HEALTH) OR MEDICAL_HEALTH = -999 THEN NULL ELSE MEDICAL_HEALTH END) <= 100 THEN 'good' END AS MEDICAL_HEALTH, CASE WHEN (CASE WHEN isnan(MENTAL_HEALTH) OR MENTAL_HEALTH = -999 THEN NULL ELSE MENTAL_HEALTH END) < 30 THEN 'poor' WHEN (CASE WHEN isnan(MENTAL_HEALTH) OR MENTAL_HEALTH = -999 THEN NULL ELSE MENTAL_HEALTH END) < 60 THEN 'fair' WHEN (CASE WHEN isnan(MENTAL_HEALTH) OR MENTAL_HEALTH = -999 THEN NULL ELSE MENTAL_HEALTH END) <= 100 THEN 'good' END AS MENTAL_HEALTH, CASE WHEN (CASE WHEN isnan(OVERALL_HEALTH) OR OVERALL_HEALTH = -999 THEN NULL ELSE OVERALL_HEALTH END) < 30 THEN 'poor' WHEN (CASE WHEN isnan(OVERALL_HEALTH) OR OVERALL_HEALTH = -999 THEN NULL ELSE OVERALL_HEALTH END) < 60 THEN 'fair' WHEN (CASE WHEN isnan(OVERALL_HEALTH) OR OVERALL_HEALTH = -999 THEN NULL ELSE OVERALL_HEALTH END) <= 100 THEN 'good' END AS OVERALL_HEALTH FROM health_rating WHERE participant_id IS NOT NULL)) WHERE _rn = 1),
p_wd AS (SELECT participant_id, whodas_avg_score FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, whodas_avg_score DESC NULLS LAST) AS _rn FROM (SELECT participant_id, submitted_at, CASE WHEN (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) >= 0 AND (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) < 0.49 THEN 'none' WHEN (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) >= 0.49 AND (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) < 1.49 THEN 'mild' WHEN (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) >= 1.49 AND (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) < 2.49 THEN 'moderate' WHEN (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) >= 2.49 AND (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) < 3.49 THEN 'severe' WHEN (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) >= 3.49 AND (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) < 4.0 THEN 'extreme' END AS whodas_avg_score FROM whodas WHERE participant_id IS NOT NULL)) WHERE _rn = 1),
p_demo AS (SELECT participant_id, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, AGE DESC NULLS LAST, GENDER DESC NULLS LAST, RACE_1 DESC NULLS LAST, EDUCATION DESC NULLS LAST, MARITAL_STATUS DESC NULLS LAST, EMPLOYMENT DESC NULLS LAST, BILINGUAL DESC NULLS LAST) AS _rn FROM (SELECT participant_id, submitted_at, CASE WHEN nullif(AGE, -999) >= 0 AND nullif(AGE, -999) < 20 THEN '< 20' WHEN nullif(AGE, -999) >= 20 AND nullif(AGE, -999) < 40 THEN '20-40' WHEN nullif(AGE, -999) >= 40 AND nullif(AGE, -999) < 60 THEN '40-60' WHEN nullif(AGE, -999) >= 60 AND nullif(AGE, -999) < 80 THEN '60-80' WHEN nullif(AGE, -999) >= 80 THEN '> 80' END AS AGE, nullif(GENDER, -999) AS GENDER, CAST(CASE WHEN nullif(RACE_1, -999) = 7 THEN 6 ELSE nullif(RACE_1, -999) END AS INTEGER) AS RACE_1, CASE WHEN nullif(EDUCATION, -999) IN (1, 2, 3, 4) THEN 'higher education' WHEN nullif(EDUCATION, -999) = 0 THEN 'secondary education' END AS EDUCATION, CASE WHEN nullif(MARITAL_STATUS, -999) = 2 THEN 'in relationship' WHEN nullif(MARITAL_STATUS, -999) IN (1, 3, 4, 5, 6) THEN 'single' END AS MARITAL_STATUS, CASE WHEN nullif(EMPLOYMENT, -999) IN (0, 1) THEN 'working' WHEN nullif(EMPLOYMENT, -999) IN (2, 3, 4) THEN 'unemployed' END AS EMPLOYMENT, CAST(CASE WHEN CASE WHEN regexp_replace(parts[1], '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') = 'the english as she is spoken' THEN 'english' ELSE regexp_replace(parts[1], '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') END = 'english' AND parts[2] IS NULL AND other IS NULL THEN 0 ELSE 1 END AS INTEGER) AS BILINGUAL
  FROM (SELECT participant_id, submitted_at, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, lang, other,
         regexp_split_to_array(lang, '\s+and\s+|,\s*|/\s*') AS parts
  FROM (SELECT participant_id, submitted_at, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, nullif(CASE WHEN regexp_replace(lower(LANGUAGE), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') IN ('englush', 'enlgish', 'engliash', 'englich') THEN 'english' ELSE regexp_replace(lower(LANGUAGE), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') END, '-999') AS lang,
               CASE WHEN regexp_matches(regexp_replace(lower(CASE WHEN OTHER_LANGUAGE = '-999' THEN NULL ELSE OTHER_LANGUAGE END), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '\b(no|none|na|ga)\b') THEN NULL ELSE regexp_replace(lower(CASE WHEN OTHER_LANGUAGE = '-999' THEN NULL ELSE OTHER_LANGUAGE END), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') END AS other
        FROM demographics WHERE participant_id IS NOT NULL)))) WHERE _rn = 1),
p_part AS (SELECT participant_id, handedness FROM participants WHERE participant_id IS NOT NULL),
ids AS (
  SELECT participant_id FROM p_audit UNION SELECT participant_id FROM p_hh UNION SELECT participant_id FROM p_mh
  UNION SELECT participant_id FROM p_hr UNION SELECT participant_id FROM p_wd UNION SELECT participant_id FROM p_demo
  UNION SELECT participant_id FROM p_part)
SELECT ids.participant_id, p_audit.Audit_Category,
       p_hh.nimh_rv_clinhx_07, p_hh.nimh_rv_clinhx_08, p_hh.nimh_rv_clinhx_09, p_hh.nimh_rv_clinhx_10, p_hh.nimh_rv_clinhx_11, p_hh.nimh_rv_clinhx_12, p_hh.nimh_rv_clinhx_13, p_hh.nimh_rv_clinhx_14, p_hh.nimh_rv_clinhx_15, p_hh.nimh_rv_clinhx_16, p_hh.nimh_rv_clinhx_17, p_hh.nimh_rv_clinhx_18, p_hh.nimh_rv_clinhx_19, p_hh.nimh_rv_clinhx_20, p_hh.nimh_rv_clinhx_21, p_hh.nimh_rv_clinhx_22, p_hh.nimh_rv_clinhx_24, p_hh.CLIN_HX_STOMACH, p_hh.DIET_RATING, p_hh.DIET_FRUIT_VEG_SERVINGS, p_hh.PHYSICAL_ACTIVITY_LEVEL, p_hh.PHYSICAL_ACTIVITY_BREATHING,
       p_mh.smoking, p_mh.depressive_indication, p_mh.anger_indication, p_mh.mania_indication, p_mh.anxiety_indication, p_mh.somatic_symptoms, p_mh.psychosis_indication, p_mh.sleep_indication, p_mh.memory_indication, p_mh.ocd_indication, p_mh.dissociation,
       p_hr.MEDICAL_HEALTH, p_hr.MENTAL_HEALTH, p_hr.OVERALL_HEALTH, p_wd.whodas_avg_score,
       p_demo.AGE, p_demo.GENDER, p_demo.RACE_1, p_demo.EDUCATION, p_demo.MARITAL_STATUS, p_demo.EMPLOYMENT,
       p_demo.BILINGUAL, p_part.handedness
FROM ids
LEFT JOIN p_audit USING (participant_id) LEFT JOIN p_hh USING (participant_id) LEFT JOIN p_mh USING (participant_id)
LEFT JOIN p_hr USING (participant_id) LEFT JOIN p_wd USING (participant_id) LEFT JOIN p_demo USING (participant_id)
LEFT JOIN p_part USING (participant_id)
