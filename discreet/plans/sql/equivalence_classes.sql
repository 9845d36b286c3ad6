-- uses screening
, cls AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, count(*) AS n FROM screening GROUP BY ALL)
SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(n AS BIGINT) AS n FROM cls
