WITH l AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, AGE DESC NULLS LAST, GENDER DESC NULLS LAST, RACE_1 DESC NULLS LAST, EDUCATION DESC NULLS LAST, MARITAL_STATUS DESC NULLS LAST, EMPLOYMENT DESC NULLS LAST, LANGUAGE DESC NULLS LAST, OTHER_LANGUAGE DESC NULLS LAST, HOUSEHOLD_SIZE DESC NULLS LAST) AS _rn FROM demographics WHERE participant_id IS NOT NULL) WHERE _rn = 1),
d AS (SELECT participant_id, nullif(AGE, -999) AS AGE, nullif(GENDER, -999) AS GENDER, nullif(RACE_1, -999) AS RACE_1, nullif(EDUCATION, -999) AS EDUCATION, nullif(MARITAL_STATUS, -999) AS MARITAL_STATUS, nullif(EMPLOYMENT, -999) AS EMPLOYMENT FROM l),
h AS (SELECT DISTINCT attribute, value, levels FROM qi_hierarchy),
x AS (SELECT d.*, h0.levels AS l0, h1.levels AS l1, h2.levels AS l2, h3.levels AS l3, h4.levels AS l4, h5.levels AS l5 FROM d
LEFT JOIN h h0 ON h0.attribute = 'AGE' AND h0.value = CAST(d.AGE AS VARCHAR)
LEFT JOIN h h1 ON h1.attribute = 'GENDER' AND h1.value = CAST(d.GENDER AS VARCHAR)
LEFT JOIN h h2 ON h2.attribute = 'RACE_1' AND h2.value = CAST(d.RACE_1 AS VARCHAR)
LEFT JOIN h h3 ON h3.attribute = 'EDUCATION' AND h3.value = CAST(d.EDUCATION AS VARCHAR)
LEFT JOIN h h4 ON h4.attribute = 'MARITAL_STATUS' AND h4.value = CAST(d.MARITAL_STATUS AS VARCHAR)
LEFT JOIN h h5 ON h5.attribute = 'EMPLOYMENT' AND h5.value = CAST(d.EMPLOYMENT AS VARCHAR)),
s AS (SELECT i, CAST((i // 243) % 4 AS INTEGER) AS AGE, CAST((i // 81) % 3 AS INTEGER) AS GENDER, CAST((i // 27) % 3 AS INTEGER) AS RACE_1, CAST((i // 9) % 3 AS INTEGER) AS EDUCATION, CAST((i // 3) % 3 AS INTEGER) AS MARITAL_STATUS, CAST((i // 1) % 3 AS INTEGER) AS EMPLOYMENT FROM range(0, 972) t(i)),
g AS (SELECT s.i, s.AGE, s.GENDER, s.RACE_1, s.EDUCATION, s.MARITAL_STATUS, s.EMPLOYMENT, CASE WHEN s.AGE = 0 THEN CAST(x.AGE AS VARCHAR) WHEN s.AGE = 3 THEN '*' ELSE coalesce(x.l0[s.AGE], '*') END AS g0, CASE WHEN s.GENDER = 0 THEN CAST(x.GENDER AS VARCHAR) WHEN s.GENDER = 2 THEN '*' ELSE coalesce(x.l1[s.GENDER], '*') END AS g1, CASE WHEN s.RACE_1 = 0 THEN CAST(x.RACE_1 AS VARCHAR) WHEN s.RACE_1 = 2 THEN '*' ELSE coalesce(x.l2[s.RACE_1], '*') END AS g2, CASE WHEN s.EDUCATION = 0 THEN CAST(x.EDUCATION AS VARCHAR) WHEN s.EDUCATION = 2 THEN '*' ELSE coalesce(x.l3[s.EDUCATION], '*') END AS g3, CASE WHEN s.MARITAL_STATUS = 0 THEN CAST(x.MARITAL_STATUS AS VARCHAR) WHEN s.MARITAL_STATUS = 2 THEN '*' ELSE coalesce(x.l4[s.MARITAL_STATUS], '*') END AS g4, CASE WHEN s.EMPLOYMENT = 0 THEN CAST(x.EMPLOYMENT AS VARCHAR) WHEN s.EMPLOYMENT = 2 THEN '*' ELSE coalesce(x.l5[s.EMPLOYMENT], '*') END AS g5 FROM s, x),
cls AS (SELECT i, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, count(*) AS n FROM g GROUP BY i, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, g0, g1, g2, g3, g4, g5)
SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, CAST(count(*) AS BIGINT) AS classes, CAST(min(n) AS BIGINT) AS k,
       CAST(coalesce(sum(n) FILTER (WHERE n < 15), 0) AS BIGINT) AS failing_rows,
       (100 * coalesce(sum(n) FILTER (WHERE n < 15), 0) <= 60 * (SELECT count(*) FROM d)) AND max(n) >= 15 AS passes
FROM cls GROUP BY i, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT
