SELECT column_name, cardinality, CASE WHEN cardinality > 25 THEN 'Continuous' ELSE 'Categorical' END AS kind FROM (
  SELECT 'participant_id' AS column_name, CAST(count(DISTINCT participant_id) AS BIGINT) AS cardinality FROM demographics
  UNION ALL SELECT 'AGE' AS column_name, CAST(count(DISTINCT AGE) AS BIGINT) AS cardinality FROM demographics
  UNION ALL SELECT 'GENDER' AS column_name, CAST(count(DISTINCT GENDER) AS BIGINT) AS cardinality FROM demographics
  UNION ALL SELECT 'RACE_1' AS column_name, CAST(count(DISTINCT RACE_1) AS BIGINT) AS cardinality FROM demographics
  UNION ALL SELECT 'EDUCATION' AS column_name, CAST(count(DISTINCT EDUCATION) AS BIGINT) AS cardinality FROM demographics
  UNION ALL SELECT 'MARITAL_STATUS' AS column_name, CAST(count(DISTINCT MARITAL_STATUS) AS BIGINT) AS cardinality FROM demographics
  UNION ALL SELECT 'EMPLOYMENT' AS column_name, CAST(count(DISTINCT EMPLOYMENT) AS BIGINT) AS cardinality FROM demographics
  UNION ALL SELECT 'LANGUAGE' AS column_name, CAST(count(DISTINCT LANGUAGE) AS BIGINT) AS cardinality FROM demographics
  UNION ALL SELECT 'OTHER_LANGUAGE' AS column_name, CAST(count(DISTINCT OTHER_LANGUAGE) AS BIGINT) AS cardinality FROM demographics
  UNION ALL SELECT 'HOUSEHOLD_SIZE' AS column_name, CAST(count(DISTINCT HOUSEHOLD_SIZE) AS BIGINT) AS cardinality FROM demographics
  UNION ALL SELECT 'submitted_at' AS column_name, CAST(count(DISTINCT submitted_at) AS BIGINT) AS cardinality FROM demographics)
