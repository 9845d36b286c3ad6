WITH latest_whodas AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, who_s1 DESC NULLS LAST, who_s2 DESC NULLS LAST, who_s3 DESC NULLS LAST, who_s4 DESC NULLS LAST, who_s5 DESC NULLS LAST, who_s6 DESC NULLS LAST, who_s7 DESC NULLS LAST, who_s8 DESC NULLS LAST, who_s9 DESC NULLS LAST, who_s10 DESC NULLS LAST, who_s11 DESC NULLS LAST, who_s12 DESC NULLS LAST, who_h1 DESC NULLS LAST, who_h2 DESC NULLS LAST, who_h3 DESC NULLS LAST) AS _rn FROM whodas WHERE participant_id IS NOT NULL) WHERE _rn = 1)
SELECT participant_id, CASE WHEN (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) >= 0 AND (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) < 0.49 THEN 'none' WHEN (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) >= 0.49 AND (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) < 1.49 THEN 'mild' WHEN (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) >= 1.49 AND (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) < 2.49 THEN 'moderate' WHEN (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) >= 2.49 AND (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) < 3.49 THEN 'severe' WHEN (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) >= 3.49 AND (CAST((coalesce(nullif(who_s1, -999), 0) + coalesce(nullif(who_s2, -999), 0) + coalesce(nullif(who_s3, -999), 0) + coalesce(nullif(who_s4, -999), 0) + coalesce(nullif(who_s5, -999), 0) + coalesce(nullif(who_s6, -999), 0) + coalesce(nullif(who_s7, -999), 0) + coalesce(nullif(who_s8, -999), 0) + coalesce(nullif(who_s9, -999), 0) + coalesce(nullif(who_s10, -999), 0) + coalesce(nullif(who_s11, -999), 0) + coalesce(nullif(who_s12, -999), 0)) AS DOUBLE) / 12.0) < 4.0 THEN 'extreme' END AS whodas_avg_score FROM latest_whodas
