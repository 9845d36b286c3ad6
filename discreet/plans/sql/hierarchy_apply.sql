WITH l AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, AGE DESC NULLS LAST, GENDER DESC NULLS LAST, RACE_1 DESC NULLS LAST, EDUCATION DESC NULLS LAST, MARITAL_STATUS DESC NULLS LAST, EMPLOYMENT DESC NULLS LAST, LANGUAGE DESC NULLS LAST, OTHER_LANGUAGE DESC NULLS LAST, HOUSEHOLD_SIZE DESC NULLS LAST) AS _rn FROM demographics WHERE participant_id IS NOT NULL) WHERE _rn = 1),
h AS (SELECT DISTINCT attribute, value, levels FROM qi_hierarchy)
SELECT participant_id,
  coalesce((SELECT levels[2] FROM h WHERE attribute = 'AGE' AND value = CAST(nullif(AGE, -999) AS VARCHAR)), '*') AS AGE,
  coalesce((SELECT levels[1] FROM h WHERE attribute = 'GENDER' AND value = CAST(nullif(GENDER, -999) AS VARCHAR)), '*') AS GENDER,
  coalesce((SELECT levels[1] FROM h WHERE attribute = 'RACE_1' AND value = CAST(nullif(RACE_1, -999) AS VARCHAR)), '*') AS RACE_1,
  coalesce((SELECT levels[1] FROM h WHERE attribute = 'EDUCATION' AND value = CAST(nullif(EDUCATION, -999) AS VARCHAR)), '*') AS EDUCATION,
  coalesce((SELECT levels[1] FROM h WHERE attribute = 'MARITAL_STATUS' AND value = CAST(nullif(MARITAL_STATUS, -999) AS VARCHAR)), '*') AS MARITAL_STATUS,
  coalesce((SELECT levels[1] FROM h WHERE attribute = 'EMPLOYMENT' AND value = CAST(nullif(EMPLOYMENT, -999) AS VARCHAR)), '*') AS EMPLOYMENT
FROM l
