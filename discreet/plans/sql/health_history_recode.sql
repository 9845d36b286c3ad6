WITH latest_health_history AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, nimh_rv_clinhx_02 DESC NULLS LAST, PREGNANT DESC NULLS LAST, nimh_rv_clinhx_01 DESC NULLS LAST, nimh_rv_clinhx_01_2 DESC NULLS LAST, nimh_rv_clinhx_01_3 DESC NULLS LAST, nimh_rv_clinhx_01_4 DESC NULLS LAST, nimh_rv_clinhx_01_5 DESC NULLS LAST, nimh_rv_clinhx_07 DESC NULLS LAST, nimh_rv_clinhx_08 DESC NULLS LAST, nimh_rv_clinhx_09 DESC NULLS LAST, nimh_rv_clinhx_10 DESC NULLS LAST, nimh_rv_clinhx_11 DESC NULLS LAST, nimh_rv_clinhx_12 DESC NULLS LAST, nimh_rv_clinhx_13 DESC NULLS LAST, nimh_rv_clinhx_14 DESC NULLS LAST, nimh_rv_clinhx_15 DESC NULLS LAST, nimh_rv_clinhx_16 DESC NULLS LAST, nimh_rv_clinhx_17 DESC NULLS LAST, nimh_rv_clinhx_18 DESC NULLS LAST, nimh_rv_clinhx_19 DESC NULLS LAST, nimh_rv_clinhx_20 DESC NULLS LAST, nimh_rv_clinhx_21 DESC NULLS LAST, nimh_rv_clinhx_22 DESC NULLS LAST, nimh_rv_clinhx_23 DESC NULLS LAST, nimh_rv_clinhx_24 DESC NULLS LAST, CLIN_HX_STOMACH DESC NULLS LAST, DIET_RATING DESC NULLS LAST, DIET_FRUIT_VEG_SERVINGS DESC NULLS LAST, PHYSICAL_ACTIVITY_LEVEL DESC NULLS LAST, PHYSICAL_ACTIVITY_BREATHING DESC NULLS LAST) AS _rn FROM health_history WHERE participant_id IS NOT NULL) WHERE _rn = 1)
SELECT participant_id, CAST(CASE WHEN nullif(nimh_rv_clinhx_07, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_07, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_07, -999) END AS INTEGER) AS nimh_rv_clinhx_07, CAST(CASE WHEN nullif(nimh_rv_clinhx_08, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_08, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_08, -999) END AS INTEGER) AS nimh_rv_clinhx_08, CAST(CASE WHEN nullif(nimh_rv_clinhx_09, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_09, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_09, -999) END AS INTEGER) AS nimh_rv_clinhx_09, CAST(CASE WHEN nullif(nimh_rv_clinhx_10, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_10, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_10, -999) END AS INTEGER) AS nimh_rv_clinhx_10, CAST(CASE WHEN nullif(nimh_rv_clinhx_11, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_11, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_11, -999) END AS INTEGER) AS nimh_rv_clinhx_11, CAST(CASE WHEN nullif(nimh_rv_clinhx_12, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_12, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_12, -999) END AS INTEGER) AS nimh_rv_clinhx_12, CAST(CASE WHEN nullif(nimh_rv_clinhx_13, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_13, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_13, -999) END AS INTEGER) AS nimh_rv_clinhx_13, CAST(CASE WHEN nullif(nimh_rv_clinhx_14, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_14, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_14, -999) END AS INTEGER) AS nimh_rv_clinhx_14, CAST(CASE WHEN nullif(nimh_rv_clinhx_15, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_15, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_15, -999) END AS INTEGER) AS nimh_rv_clinhx_15, CAST(CASE WHEN nullif(nimh_rv_clinhx_16, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_16, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_16, -999) END AS INTEGER) AS nimh_rv_clinhx_16, CAST(CASE WHEN nullif(nimh_rv_clinhx_17, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_17, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_17, -999) END AS INTEGER) AS nimh_rv_clinhx_17, CAST(CASE WHEN nullif(nimh_rv_clinhx_18, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_18, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_18, -999) END AS INTEGER) AS nimh_rv_clinhx_18, CAST(CASE WHEN nullif(nimh_rv_clinhx_19, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_19, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_19, -999) END AS INTEGER) AS nimh_rv_clinhx_19, CAST(CASE WHEN nullif(nimh_rv_clinhx_20, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_20, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_20, -999) END AS INTEGER) AS nimh_rv_clinhx_20, CAST(CASE WHEN nullif(nimh_rv_clinhx_21, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_21, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_21, -999) END AS INTEGER) AS nimh_rv_clinhx_21, CAST(CASE WHEN nullif(nimh_rv_clinhx_22, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_22, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_22, -999) END AS INTEGER) AS nimh_rv_clinhx_22, CAST(CASE WHEN nullif(nimh_rv_clinhx_24, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(nimh_rv_clinhx_24, -999) = 6 THEN 0 ELSE nullif(nimh_rv_clinhx_24, -999) END AS INTEGER) AS nimh_rv_clinhx_24, CAST(CASE WHEN nullif(CLIN_HX_STOMACH, -999) IN (0, 1, 2, 3, 4, 5) THEN 1 WHEN nullif(CLIN_HX_STOMACH, -999) = 6 THEN 0 ELSE nullif(CLIN_HX_STOMACH, -999) END AS INTEGER) AS CLIN_HX_STOMACH, nullif(DIET_RATING, -999) AS DIET_RATING, nullif(DIET_FRUIT_VEG_SERVINGS, -999) AS DIET_FRUIT_VEG_SERVINGS, nullif(PHYSICAL_ACTIVITY_LEVEL, -999) AS PHYSICAL_ACTIVITY_LEVEL, nullif(PHYSICAL_ACTIVITY_BREATHING, -999) AS PHYSICAL_ACTIVITY_BREATHING FROM latest_health_history
