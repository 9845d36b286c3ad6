-- uses screening
, kept AS (SELECT * FROM screening WHERE AGE IS NOT NULL AND GENDER IS NOT NULL AND RACE_1 IS NOT NULL AND EDUCATION IS NOT NULL AND MARITAL_STATUS IS NOT NULL AND EMPLOYMENT IS NOT NULL AND BILINGUAL IS NOT NULL AND handedness IS NOT NULL),
cls AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, count(*) AS n, count(DISTINCT Audit_Category) AS m FROM kept GROUP BY ALL)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_used, CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS uniques,
       CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l FROM cls
