SELECT column_name, missing_pct, missing_pct > 70 AS dropped FROM (
  SELECT 'nimh_rv_clinhx_02' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_02 IS NULL OR nimh_rv_clinhx_02 = '-999') / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'PREGNANT' AS column_name, 100.0 * count(*) FILTER (WHERE PREGNANT IS NULL OR PREGNANT = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_01' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_01 IS NULL OR nimh_rv_clinhx_01 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_01_2' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_01_2 IS NULL OR nimh_rv_clinhx_01_2 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_01_3' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_01_3 IS NULL OR nimh_rv_clinhx_01_3 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_01_4' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_01_4 IS NULL OR nimh_rv_clinhx_01_4 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_01_5' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_01_5 IS NULL OR nimh_rv_clinhx_01_5 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_07' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_07 IS NULL OR nimh_rv_clinhx_07 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_08' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_08 IS NULL OR nimh_rv_clinhx_08 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_09' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_09 IS NULL OR nimh_rv_clinhx_09 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_10' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_10 IS NULL OR nimh_rv_clinhx_10 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_11' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_11 IS NULL OR nimh_rv_clinhx_11 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_12' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_12 IS NULL OR nimh_rv_clinhx_12 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_13' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_13 IS NULL OR nimh_rv_clinhx_13 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_14' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_14 IS NULL OR nimh_rv_clinhx_14 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_15' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_15 IS NULL OR nimh_rv_clinhx_15 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_16' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_16 IS NULL OR nimh_rv_clinhx_16 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_17' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_17 IS NULL OR nimh_rv_clinhx_17 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_18' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_18 IS NULL OR nimh_rv_clinhx_18 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_19' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_19 IS NULL OR nimh_rv_clinhx_19 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_20' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_20 IS NULL OR nimh_rv_clinhx_20 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_21' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_21 IS NULL OR nimh_rv_clinhx_21 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_22' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_22 IS NULL OR nimh_rv_clinhx_22 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_23' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_23 IS NULL OR nimh_rv_clinhx_23 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'nimh_rv_clinhx_24' AS column_name, 100.0 * count(*) FILTER (WHERE nimh_rv_clinhx_24 IS NULL OR nimh_rv_clinhx_24 = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'CLIN_HX_STOMACH' AS column_name, 100.0 * count(*) FILTER (WHERE CLIN_HX_STOMACH IS NULL OR CLIN_HX_STOMACH = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'DIET_RATING' AS column_name, 100.0 * count(*) FILTER (WHERE DIET_RATING IS NULL OR DIET_RATING = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'DIET_FRUIT_VEG_SERVINGS' AS column_name, 100.0 * count(*) FILTER (WHERE DIET_FRUIT_VEG_SERVINGS IS NULL OR DIET_FRUIT_VEG_SERVINGS = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'PHYSICAL_ACTIVITY_LEVEL' AS column_name, 100.0 * count(*) FILTER (WHERE PHYSICAL_ACTIVITY_LEVEL IS NULL OR PHYSICAL_ACTIVITY_LEVEL = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'PHYSICAL_ACTIVITY_BREATHING' AS column_name, 100.0 * count(*) FILTER (WHERE PHYSICAL_ACTIVITY_BREATHING IS NULL OR PHYSICAL_ACTIVITY_BREATHING = -999) / count(*) AS missing_pct FROM health_history
  UNION ALL SELECT 'submitted_at' AS column_name, 100.0 * count(*) FILTER (WHERE submitted_at IS NULL) / count(*) AS missing_pct FROM health_history)
