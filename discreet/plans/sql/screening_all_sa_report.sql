-- uses screening
, cells0 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(Audit_Category AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w0 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells0),
pv0 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells0) AS p FROM cells0 GROUP BY v),
l0 AS (SELECT min(m) AS l FROM w0),
x0 AS (SELECT w0.*, pv0.p, w0.c / w0.n AS q FROM w0 JOIN pv0 ON w0.v IS NOT DISTINCT FROM pv0.v),
per0 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l0) THEN c ELSE 0 END) AS top FROM x0 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells1 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_07 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w1 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells1),
pv1 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells1) AS p FROM cells1 GROUP BY v),
l1 AS (SELECT min(m) AS l FROM w1),
x1 AS (SELECT w1.*, pv1.p, w1.c / w1.n AS q FROM w1 JOIN pv1 ON w1.v IS NOT DISTINCT FROM pv1.v),
per1 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l1) THEN c ELSE 0 END) AS top FROM x1 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells2 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_08 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w2 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells2),
pv2 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells2) AS p FROM cells2 GROUP BY v),
l2 AS (SELECT min(m) AS l FROM w2),
x2 AS (SELECT w2.*, pv2.p, w2.c / w2.n AS q FROM w2 JOIN pv2 ON w2.v IS NOT DISTINCT FROM pv2.v),
per2 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l2) THEN c ELSE 0 END) AS top FROM x2 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells3 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_09 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w3 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells3),
pv3 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells3) AS p FROM cells3 GROUP BY v),
l3 AS (SELECT min(m) AS l FROM w3),
x3 AS (SELECT w3.*, pv3.p, w3.c / w3.n AS q FROM w3 JOIN pv3 ON w3.v IS NOT DISTINCT FROM pv3.v),
per3 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l3) THEN c ELSE 0 END) AS top FROM x3 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells4 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_10 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w4 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells4),
pv4 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells4) AS p FROM cells4 GROUP BY v),
l4 AS (SELECT min(m) AS l FROM w4),
x4 AS (SELECT w4.*, pv4.p, w4.c / w4.n AS q FROM w4 JOIN pv4 ON w4.v IS NOT DISTINCT FROM pv4.v),
per4 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l4) THEN c ELSE 0 END) AS top FROM x4 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells5 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_11 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w5 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells5),
pv5 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells5) AS p FROM cells5 GROUP BY v),
l5 AS (SELECT min(m) AS l FROM w5),
x5 AS (SELECT w5.*, pv5.p, w5.c / w5.n AS q FROM w5 JOIN pv5 ON w5.v IS NOT DISTINCT FROM pv5.v),
per5 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l5) THEN c ELSE 0 END) AS top FROM x5 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells6 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_12 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w6 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells6),
pv6 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells6) AS p FROM cells6 GROUP BY v),
l6 AS (SELECT min(m) AS l FROM w6),
x6 AS (SELECT w6.*, pv6.p, w6.c / w6.n AS q FROM w6 JOIN pv6 ON w6.v IS NOT DISTINCT FROM pv6.v),
per6 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l6) THEN c ELSE 0 END) AS top FROM x6 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells7 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_13 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w7 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells7),
pv7 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells7) AS p FROM cells7 GROUP BY v),
l7 AS (SELECT min(m) AS l FROM w7),
x7 AS (SELECT w7.*, pv7.p, w7.c / w7.n AS q FROM w7 JOIN pv7 ON w7.v IS NOT DISTINCT FROM pv7.v),
per7 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l7) THEN c ELSE 0 END) AS top FROM x7 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells8 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_14 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w8 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells8),
pv8 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells8) AS p FROM cells8 GROUP BY v),
l8 AS (SELECT min(m) AS l FROM w8),
x8 AS (SELECT w8.*, pv8.p, w8.c / w8.n AS q FROM w8 JOIN pv8 ON w8.v IS NOT DISTINCT FROM pv8.v),
per8 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l8) THEN c ELSE 0 END) AS top FROM x8 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells9 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_15 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w9 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells9),
pv9 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells9) AS p FROM cells9 GROUP BY v),
l9 AS (SELECT min(m) AS l FROM w9),
x9 AS (SELECT w9.*, pv9.p, w9.c / w9.n AS q FROM w9 JOIN pv9 ON w9.v IS NOT DISTINCT FROM pv9.v),
per9 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l9) THEN c ELSE 0 END) AS top FROM x9 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells10 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_16 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w10 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells10),
pv10 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells10) AS p FROM cells10 GROUP BY v),
l10 AS (SELECT min(m) AS l FROM w10),
x10 AS (SELECT w10.*, pv10.p, w10.c / w10.n AS q FROM w10 JOIN pv10 ON w10.v IS NOT DISTINCT FROM pv10.v),
per10 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l10) THEN c ELSE 0 END) AS top FROM x10 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells11 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_17 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w11 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells11),
pv11 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells11) AS p FROM cells11 GROUP BY v),
l11 AS (SELECT min(m) AS l FROM w11),
x11 AS (SELECT w11.*, pv11.p, w11.c / w11.n AS q FROM w11 JOIN pv11 ON w11.v IS NOT DISTINCT FROM pv11.v),
per11 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l11) THEN c ELSE 0 END) AS top FROM x11 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells12 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_18 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w12 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells12),
pv12 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells12) AS p FROM cells12 GROUP BY v),
l12 AS (SELECT min(m) AS l FROM w12),
x12 AS (SELECT w12.*, pv12.p, w12.c / w12.n AS q FROM w12 JOIN pv12 ON w12.v IS NOT DISTINCT FROM pv12.v),
per12 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l12) THEN c ELSE 0 END) AS top FROM x12 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells13 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_19 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w13 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells13),
pv13 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells13) AS p FROM cells13 GROUP BY v),
l13 AS (SELECT min(m) AS l FROM w13),
x13 AS (SELECT w13.*, pv13.p, w13.c / w13.n AS q FROM w13 JOIN pv13 ON w13.v IS NOT DISTINCT FROM pv13.v),
per13 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l13) THEN c ELSE 0 END) AS top FROM x13 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells14 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_20 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w14 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells14),
pv14 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells14) AS p FROM cells14 GROUP BY v),
l14 AS (SELECT min(m) AS l FROM w14),
x14 AS (SELECT w14.*, pv14.p, w14.c / w14.n AS q FROM w14 JOIN pv14 ON w14.v IS NOT DISTINCT FROM pv14.v),
per14 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l14) THEN c ELSE 0 END) AS top FROM x14 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells15 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_21 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w15 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells15),
pv15 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells15) AS p FROM cells15 GROUP BY v),
l15 AS (SELECT min(m) AS l FROM w15),
x15 AS (SELECT w15.*, pv15.p, w15.c / w15.n AS q FROM w15 JOIN pv15 ON w15.v IS NOT DISTINCT FROM pv15.v),
per15 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l15) THEN c ELSE 0 END) AS top FROM x15 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells16 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_22 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w16 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells16),
pv16 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells16) AS p FROM cells16 GROUP BY v),
l16 AS (SELECT min(m) AS l FROM w16),
x16 AS (SELECT w16.*, pv16.p, w16.c / w16.n AS q FROM w16 JOIN pv16 ON w16.v IS NOT DISTINCT FROM pv16.v),
per16 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l16) THEN c ELSE 0 END) AS top FROM x16 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells17 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(nimh_rv_clinhx_24 AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w17 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells17),
pv17 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells17) AS p FROM cells17 GROUP BY v),
l17 AS (SELECT min(m) AS l FROM w17),
x17 AS (SELECT w17.*, pv17.p, w17.c / w17.n AS q FROM w17 JOIN pv17 ON w17.v IS NOT DISTINCT FROM pv17.v),
per17 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l17) THEN c ELSE 0 END) AS top FROM x17 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells18 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(CLIN_HX_STOMACH AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w18 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells18),
pv18 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells18) AS p FROM cells18 GROUP BY v),
l18 AS (SELECT min(m) AS l FROM w18),
x18 AS (SELECT w18.*, pv18.p, w18.c / w18.n AS q FROM w18 JOIN pv18 ON w18.v IS NOT DISTINCT FROM pv18.v),
per18 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l18) THEN c ELSE 0 END) AS top FROM x18 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells19 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(DIET_RATING AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w19 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells19),
pv19 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells19) AS p FROM cells19 GROUP BY v),
l19 AS (SELECT min(m) AS l FROM w19),
x19 AS (SELECT w19.*, pv19.p, w19.c / w19.n AS q FROM w19 JOIN pv19 ON w19.v IS NOT DISTINCT FROM pv19.v),
per19 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l19) THEN c ELSE 0 END) AS top FROM x19 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells20 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(DIET_FRUIT_VEG_SERVINGS AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w20 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells20),
pv20 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells20) AS p FROM cells20 GROUP BY v),
l20 AS (SELECT min(m) AS l FROM w20),
x20 AS (SELECT w20.*, pv20.p, w20.c / w20.n AS q FROM w20 JOIN pv20 ON w20.v IS NOT DISTINCT FROM pv20.v),
per20 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l20) THEN c ELSE 0 END) AS top FROM x20 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells21 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(PHYSICAL_ACTIVITY_LEVEL AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w21 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells21),
pv21 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells21) AS p FROM cells21 GROUP BY v),
l21 AS (SELECT min(m) AS l FROM w21),
x21 AS (SELECT w21.*, pv21.p, w21.c / w21.n AS q FROM w21 JOIN pv21 ON w21.v IS NOT DISTINCT FROM pv21.v),
per21 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l21) THEN c ELSE 0 END) AS top FROM x21 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells22 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(PHYSICAL_ACTIVITY_BREATHING AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w22 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells22),
pv22 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells22) AS p FROM cells22 GROUP BY v),
l22 AS (SELECT min(m) AS l FROM w22),
x22 AS (SELECT w22.*, pv22.p, w22.c / w22.n AS q FROM w22 JOIN pv22 ON w22.v IS NOT DISTINCT FROM pv22.v),
per22 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l22) THEN c ELSE 0 END) AS top FROM x22 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells23 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(smoking AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w23 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells23),
pv23 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells23) AS p FROM cells23 GROUP BY v),
l23 AS (SELECT min(m) AS l FROM w23),
x23 AS (SELECT w23.*, pv23.p, w23.c / w23.n AS q FROM w23 JOIN pv23 ON w23.v IS NOT DISTINCT FROM pv23.v),
per23 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l23) THEN c ELSE 0 END) AS top FROM x23 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells24 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(depressive_indication AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w24 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells24),
pv24 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells24) AS p FROM cells24 GROUP BY v),
l24 AS (SELECT min(m) AS l FROM w24),
x24 AS (SELECT w24.*, pv24.p, w24.c / w24.n AS q FROM w24 JOIN pv24 ON w24.v IS NOT DISTINCT FROM pv24.v),
per24 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l24) THEN c ELSE 0 END) AS top FROM x24 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells25 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(anger_indication AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w25 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells25),
pv25 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells25) AS p FROM cells25 GROUP BY v),
l25 AS (SELECT min(m) AS l FROM w25),
x25 AS (SELECT w25.*, pv25.p, w25.c / w25.n AS q FROM w25 JOIN pv25 ON w25.v IS NOT DISTINCT FROM pv25.v),
per25 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l25) THEN c ELSE 0 END) AS top FROM x25 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells26 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(mania_indication AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w26 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells26),
pv26 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells26) AS p FROM cells26 GROUP BY v),
l26 AS (SELECT min(m) AS l FROM w26),
x26 AS (SELECT w26.*, pv26.p, w26.c / w26.n AS q FROM w26 JOIN pv26 ON w26.v IS NOT DISTINCT FROM pv26.v),
per26 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l26) THEN c ELSE 0 END) AS top FROM x26 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells27 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(anxiety_indication AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w27 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells27),
pv27 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells27) AS p FROM cells27 GROUP BY v),
l27 AS (SELECT min(m) AS l FROM w27),
x27 AS (SELECT w27.*, pv27.p, w27.c / w27.n AS q FROM w27 JOIN pv27 ON w27.v IS NOT DISTINCT FROM pv27.v),
per27 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l27) THEN c ELSE 0 END) AS top FROM x27 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells28 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(somatic_symptoms AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w28 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells28),
pv28 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells28) AS p FROM cells28 GROUP BY v),
l28 AS (SELECT min(m) AS l FROM w28),
x28 AS (SELECT w28.*, pv28.p, w28.c / w28.n AS q FROM w28 JOIN pv28 ON w28.v IS NOT DISTINCT FROM pv28.v),
per28 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l28) THEN c ELSE 0 END) AS top FROM x28 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells29 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(psychosis_indication AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w29 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells29),
pv29 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells29) AS p FROM cells29 GROUP BY v),
l29 AS (SELECT min(m) AS l FROM w29),
x29 AS (SELECT w29.*, pv29.p, w29.c / w29.n AS q FROM w29 JOIN pv29 ON w29.v IS NOT DISTINCT FROM pv29.v),
per29 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l29) THEN c ELSE 0 END) AS top FROM x29 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells30 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(sleep_indication AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w30 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells30),
pv30 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells30) AS p FROM cells30 GROUP BY v),
l30 AS (SELECT min(m) AS l FROM w30),
x30 AS (SELECT w30.*, pv30.p, w30.c / w30.n AS q FROM w30 JOIN pv30 ON w30.v IS NOT DISTINCT FROM pv30.v),
per30 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l30) THEN c ELSE 0 END) AS top FROM x30 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells31 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(memory_indication AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w31 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells31),
pv31 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells31) AS p FROM cells31 GROUP BY v),
l31 AS (SELECT min(m) AS l FROM w31),
x31 AS (SELECT w31.*, pv31.p, w31.c / w31.n AS q FROM w31 JOIN pv31 ON w31.v IS NOT DISTINCT FROM pv31.v),
per31 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l31) THEN c ELSE 0 END) AS top FROM x31 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells32 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(ocd_indication AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w32 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells32),
pv32 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells32) AS p FROM cells32 GROUP BY v),
l32 AS (SELECT min(m) AS l FROM w32),
x32 AS (SELECT w32.*, pv32.p, w32.c / w32.n AS q FROM w32 JOIN pv32 ON w32.v IS NOT DISTINCT FROM pv32.v),
per32 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l32) THEN c ELSE 0 END) AS top FROM x32 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells33 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(dissociation AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w33 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells33),
pv33 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells33) AS p FROM cells33 GROUP BY v),
l33 AS (SELECT min(m) AS l FROM w33),
x33 AS (SELECT w33.*, pv33.p, w33.c / w33.n AS q FROM w33 JOIN pv33 ON w33.v IS NOT DISTINCT FROM pv33.v),
per33 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l33) THEN c ELSE 0 END) AS top FROM x33 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells34 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(MEDICAL_HEALTH AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w34 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells34),
pv34 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells34) AS p FROM cells34 GROUP BY v),
l34 AS (SELECT min(m) AS l FROM w34),
x34 AS (SELECT w34.*, pv34.p, w34.c / w34.n AS q FROM w34 JOIN pv34 ON w34.v IS NOT DISTINCT FROM pv34.v),
per34 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l34) THEN c ELSE 0 END) AS top FROM x34 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells35 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(MENTAL_HEALTH AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w35 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells35),
pv35 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells35) AS p FROM cells35 GROUP BY v),
l35 AS (SELECT min(m) AS l FROM w35),
x35 AS (SELECT w35.*, pv35.p, w35.c / w35.n AS q FROM w35 JOIN pv35 ON w35.v IS NOT DISTINCT FROM pv35.v),
per35 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l35) THEN c ELSE 0 END) AS top FROM x35 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells36 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(OVERALL_HEALTH AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w36 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells36),
pv36 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells36) AS p FROM cells36 GROUP BY v),
l36 AS (SELECT min(m) AS l FROM w36),
x36 AS (SELECT w36.*, pv36.p, w36.c / w36.n AS q FROM w36 JOIN pv36 ON w36.v IS NOT DISTINCT FROM pv36.v),
per36 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l36) THEN c ELSE 0 END) AS top FROM x36 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness),
cells37 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, CAST(whodas_avg_score AS VARCHAR) AS v, count(*) AS c FROM screening GROUP BY ALL),
w37 AS (SELECT *, sum(c) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS n, count(*) OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness) AS m,
         row_number() OVER (PARTITION BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness ORDER BY c DESC) AS rk FROM cells37),
pv37 AS (SELECT v, sum(c) / (SELECT sum(c) FROM cells37) AS p FROM cells37 GROUP BY v),
l37 AS (SELECT min(m) AS l FROM w37),
x37 AS (SELECT w37.*, pv37.p, w37.c / w37.n AS q FROM w37 JOIN pv37 ON w37.v IS NOT DISTINCT FROM pv37.v),
per37 AS (SELECT AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness, any_value(n) AS n, any_value(m) AS m, max(q) AS alpha_c, sum(-q * ln(q)) AS h,
         sum(greatest(q - p, 0)) AS t_c, max((q - p) / p) AS beta_c, max(least((q - p) / p, -ln(p))) AS enh_c,
         bool_and((q - p) / p <= -ln(p)) AS cap_c, max(abs(ln(q / p))) AS delta_c, max(c) AS r1,
         sum(CASE WHEN rk < (SELECT l FROM l37) THEN c ELSE 0 END) AS top FROM x37 GROUP BY AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT, BILINGUAL, handedness)
SELECT 'Audit_Category' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l0) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv0)) AS delta_gap FROM per0
UNION ALL
SELECT 'nimh_rv_clinhx_07' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l1) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv1)) AS delta_gap FROM per1
UNION ALL
SELECT 'nimh_rv_clinhx_08' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l2) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv2)) AS delta_gap FROM per2
UNION ALL
SELECT 'nimh_rv_clinhx_09' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l3) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv3)) AS delta_gap FROM per3
UNION ALL
SELECT 'nimh_rv_clinhx_10' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l4) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv4)) AS delta_gap FROM per4
UNION ALL
SELECT 'nimh_rv_clinhx_11' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l5) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv5)) AS delta_gap FROM per5
UNION ALL
SELECT 'nimh_rv_clinhx_12' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l6) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv6)) AS delta_gap FROM per6
UNION ALL
SELECT 'nimh_rv_clinhx_13' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l7) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv7)) AS delta_gap FROM per7
UNION ALL
SELECT 'nimh_rv_clinhx_14' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l8) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv8)) AS delta_gap FROM per8
UNION ALL
SELECT 'nimh_rv_clinhx_15' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l9) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv9)) AS delta_gap FROM per9
UNION ALL
SELECT 'nimh_rv_clinhx_16' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l10) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv10)) AS delta_gap FROM per10
UNION ALL
SELECT 'nimh_rv_clinhx_17' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l11) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv11)) AS delta_gap FROM per11
UNION ALL
SELECT 'nimh_rv_clinhx_18' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l12) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv12)) AS delta_gap FROM per12
UNION ALL
SELECT 'nimh_rv_clinhx_19' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l13) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv13)) AS delta_gap FROM per13
UNION ALL
SELECT 'nimh_rv_clinhx_20' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l14) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv14)) AS delta_gap FROM per14
UNION ALL
SELECT 'nimh_rv_clinhx_21' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l15) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv15)) AS delta_gap FROM per15
UNION ALL
SELECT 'nimh_rv_clinhx_22' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l16) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv16)) AS delta_gap FROM per16
UNION ALL
SELECT 'nimh_rv_clinhx_24' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l17) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv17)) AS delta_gap FROM per17
UNION ALL
SELECT 'CLIN_HX_STOMACH' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l18) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv18)) AS delta_gap FROM per18
UNION ALL
SELECT 'DIET_RATING' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l19) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv19)) AS delta_gap FROM per19
UNION ALL
SELECT 'DIET_FRUIT_VEG_SERVINGS' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l20) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv20)) AS delta_gap FROM per20
UNION ALL
SELECT 'PHYSICAL_ACTIVITY_LEVEL' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l21) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv21)) AS delta_gap FROM per21
UNION ALL
SELECT 'PHYSICAL_ACTIVITY_BREATHING' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l22) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv22)) AS delta_gap FROM per22
UNION ALL
SELECT 'smoking' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l23) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv23)) AS delta_gap FROM per23
UNION ALL
SELECT 'depressive_indication' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l24) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv24)) AS delta_gap FROM per24
UNION ALL
SELECT 'anger_indication' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l25) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv25)) AS delta_gap FROM per25
UNION ALL
SELECT 'mania_indication' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l26) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv26)) AS delta_gap FROM per26
UNION ALL
SELECT 'anxiety_indication' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l27) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv27)) AS delta_gap FROM per27
UNION ALL
SELECT 'somatic_symptoms' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l28) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv28)) AS delta_gap FROM per28
UNION ALL
SELECT 'psychosis_indication' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l29) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv29)) AS delta_gap FROM per29
UNION ALL
SELECT 'sleep_indication' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l30) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv30)) AS delta_gap FROM per30
UNION ALL
SELECT 'memory_indication' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l31) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv31)) AS delta_gap FROM per31
UNION ALL
SELECT 'ocd_indication' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l32) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv32)) AS delta_gap FROM per32
UNION ALL
SELECT 'dissociation' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l33) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv33)) AS delta_gap FROM per33
UNION ALL
SELECT 'MEDICAL_HEALTH' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l34) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv34)) AS delta_gap FROM per34
UNION ALL
SELECT 'MENTAL_HEALTH' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l35) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv35)) AS delta_gap FROM per35
UNION ALL
SELECT 'OVERALL_HEALTH' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l36) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv36)) AS delta_gap FROM per36
UNION ALL
SELECT 'whodas_avg_score' AS sa, CAST(min(n) AS BIGINT) AS k, CAST(min(m) AS BIGINT) AS l, max(t_c) AS t, max(alpha_c) AS alpha,
       exp(min(h)) AS entropy_l, CAST(CASE WHEN (SELECT l FROM l37) >= 2 THEN max(floor(r1 / (n - top)) + 1) END AS BIGINT) AS recursive_c,
       max(beta_c) AS basic_beta, max(enh_c) AS enhanced_beta, bool_and(cap_c) AS beta_cap_ok, max(delta_c) AS delta,
       bool_or(m < (SELECT count(*) FROM pv37)) AS delta_gap FROM per37
