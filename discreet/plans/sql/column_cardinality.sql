SELECT * FROM (
  SELECT 'participant_id' AS column_name, CAST(count(DISTINCT participant_id) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_1_bl' AS column_name, CAST(count(DISTINCT dsm5_1_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_2_bl' AS column_name, CAST(count(DISTINCT dsm5_2_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_3_bl' AS column_name, CAST(count(DISTINCT dsm5_3_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'broad_psychpath4' AS column_name, CAST(count(DISTINCT broad_psychpath4) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'broad_psychpath5' AS column_name, CAST(count(DISTINCT broad_psychpath5) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_6_bl' AS column_name, CAST(count(DISTINCT dsm5_6_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_7_bl' AS column_name, CAST(count(DISTINCT dsm5_7_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_8_bl' AS column_name, CAST(count(DISTINCT dsm5_8_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'broad_psychpath9' AS column_name, CAST(count(DISTINCT broad_psychpath9) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'broad_psychpath10' AS column_name, CAST(count(DISTINCT broad_psychpath10) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_12_bl' AS column_name, CAST(count(DISTINCT dsm5_12_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_13_bl' AS column_name, CAST(count(DISTINCT dsm5_13_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_14_bl' AS column_name, CAST(count(DISTINCT dsm5_14_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_15_bl' AS column_name, CAST(count(DISTINCT dsm5_15_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'broad_psychpath16' AS column_name, CAST(count(DISTINCT broad_psychpath16) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'broad_psychpath17' AS column_name, CAST(count(DISTINCT broad_psychpath17) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_18_bl' AS column_name, CAST(count(DISTINCT dsm5_18_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'dsm5_19_bl' AS column_name, CAST(count(DISTINCT dsm5_19_bl) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'broad_psychpath22' AS column_name, CAST(count(DISTINCT broad_psychpath22) AS BIGINT) AS distinct_values FROM mental_health
  UNION ALL SELECT 'submitted_at' AS column_name, CAST(count(DISTINCT submitted_at) AS BIGINT) AS distinct_values FROM mental_health)
