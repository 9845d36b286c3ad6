-- uses screening
, cells AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(Audit_Category AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
             row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells),
pv AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells) AS p FROM cells GROUP BY v),
d AS (SELECT count(*) AS dv FROM pv),
lmin AS (SELECT min(m) AS l FROM w),
x AS (SELECT w.*, pv.p, w.c / w.n AS q FROM w JOIN pv ON w.v IS NOT DISTINCT FROM pv.v),
per AS (
  SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM lmin) THEN c ELSE 0 END) AS top
  FROM x GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
report AS (
  SELECT 'Audit_Category' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t,
         max(alpha_c) AS alpha, exp(min(h)) AS entropy_l,
         CAST(CASE WHEN (SELECT l FROM lmin) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
         max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok,
         max(delta_c) AS delta, bool_or(m < (SELECT dv FROM d)) AS delta_gap
  FROM per)
SELECT alpha, k FROM report
