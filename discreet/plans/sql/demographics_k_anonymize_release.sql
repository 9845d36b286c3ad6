WITH RECURSIVE l AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, AGE DESC NULLS LAST, GENDER DESC NULLS LAST, RACE_1 DESC NULLS LAST, EDUCATION DESC NULLS LAST, MARITAL_STATUS DESC NULLS LAST, EMPLOYMENT DESC NULLS LAST, LANGUAGE DESC NULLS LAST, OTHER_LANGUAGE DESC NULLS LAST, HOUSEHOLD_SIZE DESC NULLS LAST) AS _rn FROM demographics WHERE participant_id IS NOT NULL) WHERE _rn = 1),
d AS (SELECT participant_id, nullif(AGE, -999) AS AGE, nullif(GENDER, -999) AS GENDER, nullif(RACE_1, -999) AS RACE_1, nullif(EDUCATION, -999) AS EDUCATION, nullif(MARITAL_STATUS, -999) AS MARITAL_STATUS, nullif(EMPLOYMENT, -999) AS EMPLOYMENT FROM l),
h AS (SELECT DISTINCT attribute, value, levels FROM qi_hierarchy),
x AS (SELECT d.*, h0.levels AS l0, h1.levels AS l1, h2.levels AS l2, h3.levels AS l3, h4.levels AS l4, h5.levels AS l5 FROM d
LEFT JOIN h h0 ON h0.attribute = 'AGE' AND h0.value = CAST(d.AGE AS VARCHAR)
LEFT JOIN h h1 ON h1.attribute = 'GENDER' AND h1.value = CAST(d.GENDER AS VARCHAR)
LEFT JOIN h h2 ON h2.attribute = 'RACE_1' AND h2.value = CAST(d.RACE_1 AS VARCHAR)
LEFT JOIN h h3 ON h3.attribute = 'EDUCATION' AND h3.value = CAST(d.EDUCATION AS VARCHAR)
LEFT JOIN h h4 ON h4.attribute = 'MARITAL_STATUS' AND h4.value = CAST(d.MARITAL_STATUS AS VARCHAR)
LEFT JOIN h h5 ON h5.attribute = 'EMPLOYMENT' AND h5.value = CAST(d.EMPLOYMENT AS VARCHAR)),
card AS (SELECT 0 AS q, 0 AS lv, count(DISTINCT CASE WHEN 0 = 0 THEN CAST(x.AGE AS VARCHAR) WHEN 0 = 3 THEN '*' ELSE coalesce(x.l0[0], '*') END) + max(CASE WHEN (CASE WHEN 0 = 0 THEN CAST(x.AGE AS VARCHAR) WHEN 0 = 3 THEN '*' ELSE coalesce(x.l0[0], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 0 AS q, 1 AS lv, count(DISTINCT CASE WHEN 1 = 0 THEN CAST(x.AGE AS VARCHAR) WHEN 1 = 3 THEN '*' ELSE coalesce(x.l0[1], '*') END) + max(CASE WHEN (CASE WHEN 1 = 0 THEN CAST(x.AGE AS VARCHAR) WHEN 1 = 3 THEN '*' ELSE coalesce(x.l0[1], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 0 AS q, 2 AS lv, count(DISTINCT CASE WHEN 2 = 0 THEN CAST(x.AGE AS VARCHAR) WHEN 2 = 3 THEN '*' ELSE coalesce(x.l0[2], '*') END) + max(CASE WHEN (CASE WHEN 2 = 0 THEN CAST(x.AGE AS VARCHAR) WHEN 2 = 3 THEN '*' ELSE coalesce(x.l0[2], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 0 AS q, 3 AS lv, count(DISTINCT CASE WHEN 3 = 0 THEN CAST(x.AGE AS VARCHAR) WHEN 3 = 3 THEN '*' ELSE coalesce(x.l0[3], '*') END) + max(CASE WHEN (CASE WHEN 3 = 0 THEN CAST(x.AGE AS VARCHAR) WHEN 3 = 3 THEN '*' ELSE coalesce(x.l0[3], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 1 AS q, 0 AS lv, count(DISTINCT CASE WHEN 0 = 0 THEN CAST(x.GENDER AS VARCHAR) WHEN 0 = 2 THEN '*' ELSE coalesce(x.l1[0], '*') END) + max(CASE WHEN (CASE WHEN 0 = 0 THEN CAST(x.GENDER AS VARCHAR) WHEN 0 = 2 THEN '*' ELSE coalesce(x.l1[0], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 1 AS q, 1 AS lv, count(DISTINCT CASE WHEN 1 = 0 THEN CAST(x.GENDER AS VARCHAR) WHEN 1 = 2 THEN '*' ELSE coalesce(x.l1[1], '*') END) + max(CASE WHEN (CASE WHEN 1 = 0 THEN CAST(x.GENDER AS VARCHAR) WHEN 1 = 2 THEN '*' ELSE coalesce(x.l1[1], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 1 AS q, 2 AS lv, count(DISTINCT CASE WHEN 2 = 0 THEN CAST(x.GENDER AS VARCHAR) WHEN 2 = 2 THEN '*' ELSE coalesce(x.l1[2], '*') END) + max(CASE WHEN (CASE WHEN 2 = 0 THEN CAST(x.GENDER AS VARCHAR) WHEN 2 = 2 THEN '*' ELSE coalesce(x.l1[2], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 2 AS q, 0 AS lv, count(DISTINCT CASE WHEN 0 = 0 THEN CAST(x.RACE_1 AS VARCHAR) WHEN 0 = 2 THEN '*' ELSE coalesce(x.l2[0], '*') END) + max(CASE WHEN (CASE WHEN 0 = 0 THEN CAST(x.RACE_1 AS VARCHAR) WHEN 0 = 2 THEN '*' ELSE coalesce(x.l2[0], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 2 AS q, 1 AS lv, count(DISTINCT CASE WHEN 1 = 0 THEN CAST(x.RACE_1 AS VARCHAR) WHEN 1 = 2 THEN '*' ELSE coalesce(x.l2[1], '*') END) + max(CASE WHEN (CASE WHEN 1 = 0 THEN CAST(x.RACE_1 AS VARCHAR) WHEN 1 = 2 THEN '*' ELSE coalesce(x.l2[1], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 2 AS q, 2 AS lv, count(DISTINCT CASE WHEN 2 = 0 THEN CAST(x.RACE_1 AS VARCHAR) WHEN 2 = 2 THEN '*' ELSE coalesce(x.l2[2], '*') END) + max(CASE WHEN (CASE WHEN 2 = 0 THEN CAST(x.RACE_1 AS VARCHAR) WHEN 2 = 2 THEN '*' ELSE coalesce(x.l2[2], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 3 AS q, 0 AS lv, count(DISTINCT CASE WHEN 0 = 0 THEN CAST(x.EDUCATION AS VARCHAR) WHEN 0 = 2 THEN '*' ELSE coalesce(x.l3[0], '*') END) + max(CASE WHEN (CASE WHEN 0 = 0 THEN CAST(x.EDUCATION AS VARCHAR) WHEN 0 = 2 THEN '*' ELSE coalesce(x.l3[0], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 3 AS q, 1 AS lv, count(DISTINCT CASE WHEN 1 = 0 THEN CAST(x.EDUCATION AS VARCHAR) WHEN 1 = 2 THEN '*' ELSE coalesce(x.l3[1], '*') END) + max(CASE WHEN (CASE WHEN 1 = 0 THEN CAST(x.EDUCATION AS VARCHAR) WHEN 1 = 2 THEN '*' ELSE coalesce(x.l3[1], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 3 AS q, 2 AS lv, count(DISTINCT CASE WHEN 2 = 0 THEN CAST(x.EDUCATION AS VARCHAR) WHEN 2 = 2 THEN '*' ELSE coalesce(x.l3[2], '*') END) + max(CASE WHEN (CASE WHEN 2 = 0 THEN CAST(x.EDUCATION AS VARCHAR) WHEN 2 = 2 THEN '*' ELSE coalesce(x.l3[2], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 4 AS q, 0 AS lv, count(DISTINCT CASE WHEN 0 = 0 THEN CAST(x.MARITAL_STATUS AS VARCHAR) WHEN 0 = 2 THEN '*' ELSE coalesce(x.l4[0], '*') END) + max(CASE WHEN (CASE WHEN 0 = 0 THEN CAST(x.MARITAL_STATUS AS VARCHAR) WHEN 0 = 2 THEN '*' ELSE coalesce(x.l4[0], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 4 AS q, 1 AS lv, count(DISTINCT CASE WHEN 1 = 0 THEN CAST(x.MARITAL_STATUS AS VARCHAR) WHEN 1 = 2 THEN '*' ELSE coalesce(x.l4[1], '*') END) + max(CASE WHEN (CASE WHEN 1 = 0 THEN CAST(x.MARITAL_STATUS AS VARCHAR) WHEN 1 = 2 THEN '*' ELSE coalesce(x.l4[1], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 4 AS q, 2 AS lv, count(DISTINCT CASE WHEN 2 = 0 THEN CAST(x.MARITAL_STATUS AS VARCHAR) WHEN 2 = 2 THEN '*' ELSE coalesce(x.l4[2], '*') END) + max(CASE WHEN (CASE WHEN 2 = 0 THEN CAST(x.MARITAL_STATUS AS VARCHAR) WHEN 2 = 2 THEN '*' ELSE coalesce(x.l4[2], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 5 AS q, 0 AS lv, count(DISTINCT CASE WHEN 0 = 0 THEN CAST(x.EMPLOYMENT AS VARCHAR) WHEN 0 = 2 THEN '*' ELSE coalesce(x.l5[0], '*') END) + max(CASE WHEN (CASE WHEN 0 = 0 THEN CAST(x.EMPLOYMENT AS VARCHAR) WHEN 0 = 2 THEN '*' ELSE coalesce(x.l5[0], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 5 AS q, 1 AS lv, count(DISTINCT CASE WHEN 1 = 0 THEN CAST(x.EMPLOYMENT AS VARCHAR) WHEN 1 = 2 THEN '*' ELSE coalesce(x.l5[1], '*') END) + max(CASE WHEN (CASE WHEN 1 = 0 THEN CAST(x.EMPLOYMENT AS VARCHAR) WHEN 1 = 2 THEN '*' ELSE coalesce(x.l5[1], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x
UNION ALL SELECT 5 AS q, 2 AS lv, count(DISTINCT CASE WHEN 2 = 0 THEN CAST(x.EMPLOYMENT AS VARCHAR) WHEN 2 = 2 THEN '*' ELSE coalesce(x.l5[2], '*') END) + max(CASE WHEN (CASE WHEN 2 = 0 THEN CAST(x.EMPLOYMENT AS VARCHAR) WHEN 2 = 2 THEN '*' ELSE coalesce(x.l5[2], '*') END) IS NULL THEN 1 ELSE 0 END) AS c FROM x),
path(step, v0, v1, v2, v3, v4, v5) AS (
  SELECT 0, 0, 0, 0, 0, 0, 0
  UNION ALL
  SELECT p.step + 1, p.v0 + CASE WHEN pick.q = 0 THEN 1 ELSE 0 END, p.v1 + CASE WHEN pick.q = 1 THEN 1 ELSE 0 END, p.v2 + CASE WHEN pick.q = 2 THEN 1 ELSE 0 END, p.v3 + CASE WHEN pick.q = 3 THEN 1 ELSE 0 END, p.v4 + CASE WHEN pick.q = 4 THEN 1 ELSE 0 END, p.v5 + CASE WHEN pick.q = 5 THEN 1 ELSE 0 END
  FROM path p, LATERAL (SELECT q FROM (SELECT 0 AS q, (SELECT c FROM card WHERE q = 0 AND lv = p.v0) AS c WHERE p.v0 < 3 UNION ALL SELECT 1 AS q, (SELECT c FROM card WHERE q = 1 AND lv = p.v1) AS c WHERE p.v1 < 2 UNION ALL SELECT 2 AS q, (SELECT c FROM card WHERE q = 2 AND lv = p.v2) AS c WHERE p.v2 < 2 UNION ALL SELECT 3 AS q, (SELECT c FROM card WHERE q = 3 AND lv = p.v3) AS c WHERE p.v3 < 2 UNION ALL SELECT 4 AS q, (SELECT c FROM card WHERE q = 4 AND lv = p.v4) AS c WHERE p.v4 < 2 UNION ALL SELECT 5 AS q, (SELECT c FROM card WHERE q = 5 AND lv = p.v5) AS c WHERE p.v5 < 2) ORDER BY c DESC, q LIMIT 1) pick),
g AS (SELECT path.step, x.participant_id, CASE WHEN path.v0 = 0 THEN CAST(x.AGE AS VARCHAR) WHEN path.v0 = 3 THEN '*' ELSE coalesce(x.l0[path.v0], '*') END AS g0, CASE WHEN path.v1 = 0 THEN CAST(x.GENDER AS VARCHAR) WHEN path.v1 = 2 THEN '*' ELSE coalesce(x.l1[path.v1], '*') END AS g1, CASE WHEN path.v2 = 0 THEN CAST(x.RACE_1 AS VARCHAR) WHEN path.v2 = 2 THEN '*' ELSE coalesce(x.l2[path.v2], '*') END AS g2, CASE WHEN path.v3 = 0 THEN CAST(x.EDUCATION AS VARCHAR) WHEN path.v3 = 2 THEN '*' ELSE coalesce(x.l3[path.v3], '*') END AS g3, CASE WHEN path.v4 = 0 THEN CAST(x.MARITAL_STATUS AS VARCHAR) WHEN path.v4 = 2 THEN '*' ELSE coalesce(x.l4[path.v4], '*') END AS g4, CASE WHEN path.v5 = 0 THEN CAST(x.EMPLOYMENT AS VARCHAR) WHEN path.v5 = 2 THEN '*' ELSE coalesce(x.l5[path.v5], '*') END AS g5 FROM path, x),
gn AS (SELECT *, count(*) OVER (PARTITION BY step, g0, g1, g2, g3, g4, g5) AS n FROM g),
st AS (SELECT step, count(*) FILTER (WHERE n < 15) AS failing, count(*) AS total, max(n) AS mx FROM gn GROUP BY step),
chosen AS (SELECT min(step) AS step FROM st WHERE 100 * failing <= 60 * total AND mx >= 15)
SELECT participant_id, g0 AS AGE, g1 AS GENDER, g2 AS RACE_1, g3 AS EDUCATION, g4 AS MARITAL_STATUS, g5 AS EMPLOYMENT
FROM gn WHERE step = (SELECT step FROM chosen) AND n >= 15
