-- uses screening
, loo AS (
  SELECT 'AGE' AS removed, count(*) AS distinct_tuples, count(*) FILTER (WHERE n = 1) AS uniques, (SELECT count(DISTINCT AGE) FROM screening) AS card FROM (SELECT count(*) AS n FROM screening GROUP BY GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness)
  UNION ALL SELECT 'GENDER' AS removed, count(*) AS distinct_tuples, count(*) FILTER (WHERE n = 1) AS uniques, (SELECT count(DISTINCT GENDER) FROM screening) AS card FROM (SELECT count(*) AS n FROM screening GROUP BY AGE, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness)
  UNION ALL SELECT 'RACE_1' AS removed, count(*) AS distinct_tuples, count(*) FILTER (WHERE n = 1) AS uniques, (SELECT count(DISTINCT RACE_1) FROM screening) AS card FROM (SELECT count(*) AS n FROM screening GROUP BY AGE, GENDER, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness)
  UNION ALL SELECT 'EDUCATION' AS removed, count(*) AS distinct_tuples, count(*) FILTER (WHERE n = 1) AS uniques, (SELECT count(DISTINCT EDUCATION) FROM screening) AS card FROM (SELECT count(*) AS n FROM screening GROUP BY AGE, GENDER, RACE_1, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness)
  UNION ALL SELECT 'MARITAL_STATUS' AS removed, count(*) AS distinct_tuples, count(*) FILTER (WHERE n = 1) AS uniques, (SELECT count(DISTINCT MARITAL_STATUS) FROM screening) AS card FROM (SELECT count(*) AS n FROM screening GROUP BY AGE, GENDER, RACE_1, EDUCATION, EMPLOYMENT, BILINGUAL, handedness)
  UNION ALL SELECT 'EMPLOYMENT' AS removed, count(*) AS distinct_tuples, count(*) FILTER (WHERE n = 1) AS uniques, (SELECT count(DISTINCT EMPLOYMENT) FROM screening) AS card FROM (SELECT count(*) AS n FROM screening GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, BILINGUAL, handedness)
  UNION ALL SELECT 'BILINGUAL' AS removed, count(*) AS distinct_tuples, count(*) FILTER (WHERE n = 1) AS uniques, (SELECT count(DISTINCT BILINGUAL) FROM screening) AS card FROM (SELECT count(*) AS n FROM screening GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, handedness)
  UNION ALL SELECT 'handedness' AS removed, count(*) AS distinct_tuples, count(*) FILTER (WHERE n = 1) AS uniques, (SELECT count(DISTINCT handedness) FROM screening) AS card FROM (SELECT count(*) AS n FROM screening GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL)),
full_u AS (SELECT count(*) FILTER (WHERE n = 1) AS u FROM (SELECT count(*) AS n FROM screening GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness))
SELECT removed, CAST(distinct_tuples AS BIGINT) AS distinct_tuples FROM loo
