-- uses screening
SELECT participant_id AS participant_id, Audit_Category AS audit_category, nimh_rv_clinhx_07 AS nimh_rv_clinhx_07, nimh_rv_clinhx_08 AS nimh_rv_clinhx_08, nimh_rv_clinhx_09 AS nimh_rv_clinhx_09, nimh_rv_clinhx_10 AS nimh_rv_clinhx_10, nimh_rv_clinhx_11 AS nimh_rv_clinhx_11, nimh_rv_clinhx_12 AS nimh_rv_clinhx_12, nimh_rv_clinhx_13 AS nimh_rv_clinhx_13, nimh_rv_clinhx_14 AS nimh_rv_clinhx_14, nimh_rv_clinhx_15 AS nimh_rv_clinhx_15, nimh_rv_clinhx_16 AS nimh_rv_clinhx_16, nimh_rv_clinhx_17 AS nimh_rv_clinhx_17, nimh_rv_clinhx_18 AS nimh_rv_clinhx_18, nimh_rv_clinhx_19 AS nimh_rv_clinhx_19, nimh_rv_clinhx_20 AS nimh_rv_clinhx_20, nimh_rv_clinhx_21 AS nimh_rv_clinhx_21, nimh_rv_clinhx_22 AS nimh_rv_clinhx_22, nimh_rv_clinhx_24 AS nimh_rv_clinhx_24, CLIN_HX_STOMACH AS clin_hx_stomach, DIET_RATING AS diet_rating, DIET_FRUIT_VEG_SERVINGS AS diet_fruit_veg_servings, PHYSICAL_ACTIVITY_LEVEL AS physical_activity_level, PHYSICAL_ACTIVITY_BREATHING AS physical_activity_breathing, smoking AS smoking, depressive_indication AS depressive_indication, anger_indication AS anger_indication, mania_indication AS mania_indication, anxiety_indication AS anxiety_indication, somatic_symptoms AS somatic_symptoms, psychosis_indication AS psychosis_indication, sleep_indication AS sleep_indication, memory_indication AS memory_indication, ocd_indication AS ocd_indication, '*' AS dissociation, MEDICAL_HEALTH AS medical_health, MENTAL_HEALTH AS mental_health, OVERALL_HEALTH AS overall_health, whodas_avg_score AS whodas_avg_score, AGE AS age, GENDER AS gender, RACE_1 AS race_1, EDUCATION AS education, MARITAL_STATUS AS marital_status, EMPLOYMENT AS employment, BILINGUAL AS bilingual, handedness AS handedness FROM screening
