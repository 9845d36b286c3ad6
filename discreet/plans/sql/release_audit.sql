-- uses screening
, ls AS (SELECT participant_id AS participant_id, Audit_Category AS audit_category, nimh_rv_clinhx_07 AS nimh_rv_clinhx_07, nimh_rv_clinhx_08 AS nimh_rv_clinhx_08, nimh_rv_clinhx_09 AS nimh_rv_clinhx_09, nimh_rv_clinhx_10 AS nimh_rv_clinhx_10, nimh_rv_clinhx_11 AS nimh_rv_clinhx_11, nimh_rv_clinhx_12 AS nimh_rv_clinhx_12, nimh_rv_clinhx_13 AS nimh_rv_clinhx_13, nimh_rv_clinhx_14 AS nimh_rv_clinhx_14, nimh_rv_clinhx_15 AS nimh_rv_clinhx_15, nimh_rv_clinhx_16 AS nimh_rv_clinhx_16, nimh_rv_clinhx_17 AS nimh_rv_clinhx_17, nimh_rv_clinhx_18 AS nimh_rv_clinhx_18, nimh_rv_clinhx_19 AS nimh_rv_clinhx_19, nimh_rv_clinhx_20 AS nimh_rv_clinhx_20, nimh_rv_clinhx_21 AS nimh_rv_clinhx_21, nimh_rv_clinhx_22 AS nimh_rv_clinhx_22, nimh_rv_clinhx_24 AS nimh_rv_clinhx_24, CLIN_HX_STOMACH AS clin_hx_stomach, DIET_RATING AS diet_rating, DIET_FRUIT_VEG_SERVINGS AS diet_fruit_veg_servings, PHYSICAL_ACTIVITY_LEVEL AS physical_activity_level, PHYSICAL_ACTIVITY_BREATHING AS physical_activity_breathing, smoking AS smoking, depressive_indication AS depressive_indication, anger_indication AS anger_indication, mania_indication AS mania_indication, anxiety_indication AS anxiety_indication, somatic_symptoms AS somatic_symptoms, psychosis_indication AS psychosis_indication, sleep_indication AS sleep_indication, memory_indication AS memory_indication, ocd_indication AS ocd_indication, dissociation AS dissociation, MEDICAL_HEALTH AS medical_health, MENTAL_HEALTH AS mental_health, OVERALL_HEALTH AS overall_health, whodas_avg_score AS whodas_avg_score, AGE AS age, GENDER AS gender, RACE_1 AS race_1, EDUCATION AS education, MARITAL_STATUS AS marital_status, EMPLOYMENT AS employment, BILINGUAL AS bilingual, handedness AS handedness FROM screening),
card AS (
  SELECT 'age' AS qi, 0 AS pos, count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS c FROM ls
  UNION ALL SELECT 'education' AS qi, 1 AS pos, count(DISTINCT education) + max(CASE WHEN education IS NULL THEN 1 ELSE 0 END) AS c FROM ls
  UNION ALL SELECT 'marital_status' AS qi, 2 AS pos, count(DISTINCT marital_status) + max(CASE WHEN marital_status IS NULL THEN 1 ELSE 0 END) AS c FROM ls
  UNION ALL SELECT 'employment' AS qi, 3 AS pos, count(DISTINCT employment) + max(CASE WHEN employment IS NULL THEN 1 ELSE 0 END) AS c FROM ls
  UNION ALL SELECT 'bilingual' AS qi, 4 AS pos, count(DISTINCT bilingual) + max(CASE WHEN bilingual IS NULL THEN 1 ELSE 0 END) AS c FROM ls
  UNION ALL SELECT 'gender' AS qi, 5 AS pos, count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS c FROM ls),
ord AS (SELECT qi, row_number() OVER (ORDER BY c DESC, pos) AS r FROM card),
keyed0 AS (SELECT j, ls.*, CASE WHEN (SELECT r FROM ord WHERE qi = 'age') <= j THEN '*' ELSE CAST(age AS VARCHAR) END AS g_age, CASE WHEN (SELECT r FROM ord WHERE qi = 'education') <= j THEN '*' ELSE CAST(education AS VARCHAR) END AS g_education, CASE WHEN (SELECT r FROM ord WHERE qi = 'marital_status') <= j THEN '*' ELSE CAST(marital_status AS VARCHAR) END AS g_marital_status, CASE WHEN (SELECT r FROM ord WHERE qi = 'employment') <= j THEN '*' ELSE CAST(employment AS VARCHAR) END AS g_employment, CASE WHEN (SELECT r FROM ord WHERE qi = 'bilingual') <= j THEN '*' ELSE CAST(bilingual AS VARCHAR) END AS g_bilingual, CASE WHEN (SELECT r FROM ord WHERE qi = 'gender') <= j THEN '*' ELSE CAST(gender AS VARCHAR) END AS g_gender FROM ls, range(0, 7) t(j)),
keyed AS (SELECT *, count(*) OVER (PARTITION BY j, g_age, g_education, g_marital_status, g_employment, g_bilingual, g_gender) AS n FROM keyed0),
st AS (SELECT j, count(*) FILTER (WHERE NOT (n >= 15)) AS failing, count(*) AS total,
              count(*) FILTER (WHERE n >= 15) AS passing FROM keyed GROUP BY j),
chosen AS (SELECT min(j) AS j FROM st WHERE 100 * failing <= 60 * total AND passing > 0),
released AS (SELECT * FROM keyed WHERE j = (SELECT j FROM chosen) AND n >= 15),
rel AS (SELECT participant_id, audit_category, nimh_rv_clinhx_07, nimh_rv_clinhx_08, nimh_rv_clinhx_09, nimh_rv_clinhx_10, nimh_rv_clinhx_11, nimh_rv_clinhx_12, nimh_rv_clinhx_13, nimh_rv_clinhx_14, nimh_rv_clinhx_15, nimh_rv_clinhx_16, nimh_rv_clinhx_17, nimh_rv_clinhx_18, nimh_rv_clinhx_19, nimh_rv_clinhx_20, nimh_rv_clinhx_21, nimh_rv_clinhx_22, nimh_rv_clinhx_24, clin_hx_stomach, diet_rating, diet_fruit_veg_servings, physical_activity_level, physical_activity_breathing, smoking, depressive_indication, anger_indication, mania_indication, anxiety_indication, somatic_symptoms, psychosis_indication, sleep_indication, memory_indication, ocd_indication, '*' AS dissociation, medical_health, mental_health, overall_health, whodas_avg_score, g_age AS age, g_gender AS gender, race_1, g_education AS education, g_marital_status AS marital_status, g_employment AS employment, g_bilingual AS bilingual, handedness FROM released)
, cells AS (SELECT age, education, marital_status, employment, bilingual, gender, CAST(race_1 AS VARCHAR) AS v, count(*) AS c FROM rel GROUP BY ALL),
w AS (SELECT *, sum(c) OVER (PARTITION BY age, education, marital_status, employment, bilingual, gender) AS n, count(*) OVER (PARTITION BY age, education, marital_status, employment, bilingual, gender) AS m FROM cells),
pv AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells) AS p FROM cells GROUP BY v),
x AS (SELECT w.*, pv.p, w.c / w.n AS q FROM w JOIN pv ON w.v IS NOT DISTINCT FROM pv.v),
per AS (SELECT age, education, marital_status, employment, bilingual, gender, any_value(n) AS n, any_value(m) AS m, sum(greatest(q - p, 0)) AS t_c FROM x GROUP BY age, education, marital_status, employment, bilingual, gender)
SELECT CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t,
       CAST((SELECT count(*) FROM ls) - (SELECT count(*) FROM rel) AS BIGINT) AS suppressed,
       100.0 * ((SELECT count(*) FROM ls) - (SELECT count(*) FROM rel)) / (SELECT count(*) FROM ls) AS suppressed_pct
FROM per
