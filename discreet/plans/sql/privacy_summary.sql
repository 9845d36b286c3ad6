-- uses screening
, cells AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, Audit_Category, count(*) AS c FROM screening GROUP BY ALL),
cls AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, sum(c) AS n, count(*) AS m FROM cells GROUP BY ALL)
SELECT CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS uniques, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l FROM cls
