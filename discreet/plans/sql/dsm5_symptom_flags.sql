WITH latest_mental_health AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, dsm5_1_bl DESC NULLS LAST, dsm5_2_bl DESC NULLS LAST, dsm5_3_bl DESC NULLS LAST, broad_psychpath4 DESC NULLS LAST, broad_psychpath5 DESC NULLS LAST, dsm5_6_bl DESC NULLS LAST, dsm5_7_bl DESC NULLS LAST, dsm5_8_bl DESC NULLS LAST, broad_psychpath9 DESC NULLS LAST, broad_psychpath10 DESC NULLS LAST, dsm5_12_bl DESC NULLS LAST, dsm5_13_bl DESC NULLS LAST, dsm5_14_bl DESC NULLS LAST, dsm5_15_bl DESC NULLS LAST, broad_psychpath16 DESC NULLS LAST, broad_psychpath17 DESC NULLS LAST, dsm5_18_bl DESC NULLS LAST, dsm5_19_bl DESC NULLS LAST, broad_psychpath22 DESC NULLS LAST) AS _rn FROM mental_health WHERE participant_id IS NOT NULL) WHERE _rn = 1)
SELECT participant_id, nullif(broad_psychpath22, -999) AS smoking, CAST(CASE WHEN nullif(dsm5_1_bl, -999) >= 2 OR nullif(dsm5_2_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS depressive_indication, CAST(CASE WHEN nullif(dsm5_3_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS anger_indication, CAST(CASE WHEN nullif(broad_psychpath4, -999) >= 2 OR nullif(broad_psychpath5, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS mania_indication, CAST(CASE WHEN nullif(dsm5_6_bl, -999) >= 2 OR nullif(dsm5_7_bl, -999) >= 2 OR nullif(dsm5_8_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS anxiety_indication, CAST(CASE WHEN nullif(broad_psychpath9, -999) >= 2 OR nullif(broad_psychpath10, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS somatic_symptoms, CAST(CASE WHEN nullif(dsm5_12_bl, -999) >= 1 OR nullif(dsm5_13_bl, -999) >= 1 THEN 1 ELSE 0 END AS INTEGER) AS psychosis_indication, CAST(CASE WHEN nullif(dsm5_14_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS sleep_indication, CAST(CASE WHEN nullif(dsm5_15_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS memory_indication, CAST(CASE WHEN nullif(broad_psychpath16, -999) >= 2 OR nullif(broad_psychpath17, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS ocd_indication, CAST(CASE WHEN nullif(dsm5_18_bl, -999) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS dissociation FROM latest_mental_health
