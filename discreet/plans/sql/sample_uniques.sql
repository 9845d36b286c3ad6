-- uses screening
, cls AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, count(*) AS n FROM screening GROUP BY ALL)
SELECT CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS uniques FROM cls
