-- uses screening
, cls AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, count(*) AS n FROM screening GROUP BY ALL),
g AS (SELECT grouping_id(AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS gid, sum(n) AS n FROM cls GROUP BY CUBE (AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness))
SELECT list_filter([CASE WHEN gid & 128 = 0 THEN 'AGE' END, CASE WHEN gid & 64 = 0 THEN 'GENDER' END, CASE WHEN gid & 32 = 0 THEN 'RACE_1' END, CASE WHEN gid & 16 = 0 THEN 'EDUCATION' END, CASE WHEN gid & 8 = 0 THEN 'MARITAL_STATUS' END, CASE WHEN gid & 4 = 0 THEN 'EMPLOYMENT' END, CASE WHEN gid & 2 = 0 THEN 'BILINGUAL' END, CASE WHEN gid & 1 = 0 THEN 'handedness' END], lambda x: x IS NOT NULL) AS qis, CAST(len(list_filter([CASE WHEN gid & 128 = 0 THEN 'AGE' END, CASE WHEN gid & 64 = 0 THEN 'GENDER' END, CASE WHEN gid & 32 = 0 THEN 'RACE_1' END, CASE WHEN gid & 16 = 0 THEN 'EDUCATION' END, CASE WHEN gid & 8 = 0 THEN 'MARITAL_STATUS' END, CASE WHEN gid & 4 = 0 THEN 'EMPLOYMENT' END, CASE WHEN gid & 2 = 0 THEN 'BILINGUAL' END, CASE WHEN gid & 1 = 0 THEN 'handedness' END], lambda x: x IS NOT NULL)) AS INTEGER) AS size,
       CAST(count(*) AS BIGINT) AS classes, CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS uniques
FROM g WHERE gid != 255 GROUP BY gid
