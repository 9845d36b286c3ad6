-- uses screening
, kept AS (SELECT * EXCLUDE (participant_id) FROM screening WHERE AGE IS NOT NULL AND GENDER IS NOT NULL AND RACE_1 IS NOT NULL AND EDUCATION IS NOT NULL AND MARITAL_STATUS IS NOT NULL AND EMPLOYMENT IS NOT NULL AND BILINGUAL IS NOT NULL AND handedness IS NOT NULL),
classes AS (SELECT count(*) AS n FROM kept GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
long AS (
  SELECT * FROM (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(COLUMNS(* EXCLUDE (AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness)) AS VARCHAR) FROM kept)
  UNPIVOT INCLUDE NULLS (v FOR sa IN (COLUMNS(* EXCLUDE (AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness))))
), cells AS (SELECT sa, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY ALL),
w AS (
  SELECT *, sum(c) OVER cls AS n, count(*) OVER cls AS m, row_number() OVER (PARTITION BY sa, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk
  FROM cells WINDOW cls AS (PARTITION BY sa, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness)
), pv AS (
  SELECT sa, v, sum(c) / sum(sum(c)) OVER (PARTITION BY sa) AS p, count(*) OVER (PARTITION BY sa) AS dv FROM cells GROUP BY sa, v
), lmin AS (
  SELECT sa, CASE WHEN count(DISTINCT (AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness)) < (SELECT count(*) FROM classes) THEN 0 ELSE min(m) END AS l FROM w GROUP BY sa
), x AS (SELECT w.*, p, dv, l, c / n AS q FROM w JOIN pv USING (sa, v) JOIN lmin USING (sa)),
per AS (
  SELECT sa, any_value(m) AS m, any_value(l) AS l, any_value(dv) AS dv, max(q) AS alpha, sum(-q * ln(q)) AS h,
    sum(greatest(q - p, 0)) AS t, max((q - p) / p) AS beta, max(least((q - p) / p, -ln(p))) AS enhanced,
    bool_and((q - p) / p <= -ln(p)) AS cap, max(abs(ln(q / p))) AS delta,
    floor(max(c) / sum(CASE WHEN rk < l THEN 0 ELSE c END)) + 1 AS rc
  FROM x GROUP BY sa, AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness
), measured AS (
  SELECT sa, max(t) AS t, max(alpha) AS alpha, exp(min(h)) AS entropy_l,
    CAST(CASE WHEN any_value(l) >= 2 THEN max(rc) END AS BIGINT) AS recursive_c, max(beta) AS basic_beta,
    max(enhanced) AS enhanced_beta, bool_and(cap) AS beta_cap_ok, max(delta) AS delta, bool_or(m < dv) AS delta_gap
  FROM per GROUP BY sa
)
SELECT sa, (SELECT count(*) FROM kept) AS rows_used, (SELECT min(n) FROM classes) AS k, CAST(coalesce(l, 0) AS BIGINT) AS l,
  t, alpha, entropy_l, recursive_c, basic_beta, enhanced_beta, beta_cap_ok, delta, delta_gap
FROM (SELECT DISTINCT sa FROM long) LEFT JOIN lmin USING (sa) LEFT JOIN measured USING (sa)
