-- uses screening
SELECT * FROM (
  SELECT 'participant_id' AS column_name, 100.0 * count(*) FILTER (WHERE participant_id IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'Audit_Category' AS column_name, 100.0 * count(*) FILTER (WHERE Audit_Category IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_07' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_07 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_08' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_08 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_09' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_09 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_10' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_10 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_11' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_11 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_12' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_12 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_13' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_13 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_14' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_14 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_15' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_15 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_16' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_16 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_17' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_17 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_18' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_18 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_19' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_19 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_20' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_20 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_21' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_21 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_22' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_22 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'nimh_rv_clinhx_24' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_24 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'CLIN_HX_STOMACH' AS column_name, 100.0 * count(*) FILTER (WHERE CLIN_HX_STOMACH IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'DIET_RATING' AS column_name, 100.0 * count(*) FILTER (WHERE DIET_RATING IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'DIET_FRUIT_VEG_SERVINGS' AS column_name, 100.0 * count(*) FILTER (WHERE DIET_FRUIT_VEG_SERVINGS IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'PHYSICAL_ACTIVITY_LEVEL' AS column_name, 100.0 * count(*) FILTER (WHERE PHYSICAL_ACTIVITY_LEVEL IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'PHYSICAL_ACTIVITY_BREATHING' AS column_name, 100.0 * count(*) FILTER (WHERE PHYSICAL_ACTIVITY_BREATHING IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'smoking' AS column_name, 100.0 * count(*) FILTER (WHERE smoking IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'depressive_indication' AS column_name, 100.0 * count(*) FILTER (WHERE depressive_indication IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'anger_indication' AS column_name, 100.0 * count(*) FILTER (WHERE anger_indication IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'mania_indication' AS column_name, 100.0 * count(*) FILTER (WHERE mania_indication IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'anxiety_indication' AS column_name, 100.0 * count(*) FILTER (WHERE anxiety_indication IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'somatic_symptoms' AS column_name, 100.0 * count(*) FILTER (WHERE somatic_symptoms IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'psychosis_indication' AS column_name, 100.0 * count(*) FILTER (WHERE psychosis_indication IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'sleep_indication' AS column_name, 100.0 * count(*) FILTER (WHERE sleep_indication IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'memory_indication' AS column_name, 100.0 * count(*) FILTER (WHERE memory_indication IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'ocd_indication' AS column_name, 100.0 * count(*) FILTER (WHERE ocd_indication IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'dissociation' AS column_name, 100.0 * count(*) FILTER (WHERE dissociation IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'MEDICAL_HEALTH' AS column_name, 100.0 * count(*) FILTER (WHERE MEDICAL_HEALTH IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'MENTAL_HEALTH' AS column_name, 100.0 * count(*) FILTER (WHERE MENTAL_HEALTH IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'OVERALL_HEALTH' AS column_name, 100.0 * count(*) FILTER (WHERE OVERALL_HEALTH IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'whodas_avg_score' AS column_name, 100.0 * count(*) FILTER (WHERE whodas_avg_score IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'AGE' AS column_name, 100.0 * count(*) FILTER (WHERE AGE IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'GENDER' AS column_name, 100.0 * count(*) FILTER (WHERE GENDER IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'RACE_1' AS column_name, 100.0 * count(*) FILTER (WHERE RACE_1 IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'EDUCATION' AS column_name, 100.0 * count(*) FILTER (WHERE EDUCATION IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'MARITAL_STATUS' AS column_name, 100.0 * count(*) FILTER (WHERE MARITAL_STATUS IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'EMPLOYMENT' AS column_name, 100.0 * count(*) FILTER (WHERE EMPLOYMENT IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'BILINGUAL' AS column_name, 100.0 * count(*) FILTER (WHERE BILINGUAL IS NULL) / count(*) AS missing_pct FROM screening
  UNION ALL SELECT 'handedness' AS column_name, 100.0 * count(*) FILTER (WHERE handedness IS NULL) / count(*) AS missing_pct FROM screening)
