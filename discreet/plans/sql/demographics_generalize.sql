WITH latest_demographics AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, AGE DESC NULLS LAST, GENDER DESC NULLS LAST, RACE_1 DESC NULLS LAST, EDUCATION DESC NULLS LAST, MARITAL_STATUS DESC NULLS LAST, EMPLOYMENT DESC NULLS LAST, LANGUAGE DESC NULLS LAST, OTHER_LANGUAGE DESC NULLS LAST, HOUSEHOLD_SIZE DESC NULLS LAST) AS _rn FROM demographics WHERE participant_id IS NOT NULL) WHERE _rn = 1)
SELECT participant_id, CASE WHEN nullif(AGE, -999) >= 0 AND nullif(AGE, -999) < 20 THEN '< 20' WHEN nullif(AGE, -999) >= 20 AND nullif(AGE, -999) < 40 THEN '20-40' WHEN nullif(AGE, -999) >= 40 AND nullif(AGE, -999) < 60 THEN '40-60' WHEN nullif(AGE, -999) >= 60 AND nullif(AGE, -999) < 80 THEN '60-80' WHEN nullif(AGE, -999) >= 80 THEN '> 80' END AS AGE, nullif(GENDER, -999) AS GENDER, CAST(CASE WHEN nullif(RACE_1, -999) = 7 THEN 6 ELSE nullif(RACE_1, -999) END AS INTEGER) AS RACE_1, CASE WHEN nullif(EDUCATION, -999) IN (1, 2, 3, 4) THEN 'higher education' WHEN nullif(EDUCATION, -999) = 0 THEN 'secondary education' END AS EDUCATION, CASE WHEN nullif(MARITAL_STATUS, -999) = 2 THEN 'in relationship' WHEN nullif(MARITAL_STATUS, -999) IN (1, 3, 4, 5, 6) THEN 'single' END AS MARITAL_STATUS, CASE WHEN nullif(EMPLOYMENT, -999) IN (0, 1) THEN 'working' WHEN nullif(EMPLOYMENT, -999) IN (2, 3, 4) THEN 'unemployed' END AS EMPLOYMENT FROM latest_demographics
