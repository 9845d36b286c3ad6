-- uses screening
, sizes AS (
  SELECT participant_id,
    count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n,
    count(*) OVER (PARTITION BY GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS without_0,
    count(*) OVER (PARTITION BY AGE, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS without_1,
    count(*) OVER (PARTITION BY AGE, GENDER, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS without_2,
    count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS without_3,
    count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, EMPLOYMENT, BILINGUAL, handedness) AS without_4,
    count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, BILINGUAL, handedness) AS without_5,
    count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, handedness) AS without_6,
    count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL) AS without_7
  FROM screening
), best AS (
  SELECT *, greatest(without_0, without_1, without_2, without_3, without_4, without_5, without_6, without_7) AS most FROM sizes
)
SELECT participant_id, n AS class_size, 1 / n::DOUBLE AS risk,
  CASE most WHEN n THEN NULL WHEN without_0 THEN 'AGE' WHEN without_1 THEN 'GENDER' WHEN without_2 THEN 'RACE_1' WHEN without_3 THEN 'EDUCATION' WHEN without_4 THEN 'MARITAL_STATUS' WHEN without_5 THEN 'EMPLOYMENT' WHEN without_6 THEN 'BILINGUAL' WHEN without_7 THEN 'handedness' END AS revealing_qi,
  most AS size_without
FROM best
