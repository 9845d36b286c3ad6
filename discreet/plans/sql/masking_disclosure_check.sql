WITH ratings AS (SELECT participant_id, CASE WHEN isnan(MEDICAL_HEALTH) OR MEDICAL_HEALTH = -999 THEN NULL ELSE MEDICAL_HEALTH END AS MEDICAL_HEALTH, CASE WHEN isnan(MENTAL_HEALTH) OR MENTAL_HEALTH = -999 THEN NULL ELSE MENTAL_HEALTH END AS MENTAL_HEALTH, CASE WHEN isnan(OVERALL_HEALTH) OR OVERALL_HEALTH = -999 THEN NULL ELSE OVERALL_HEALTH END AS OVERALL_HEALTH FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, MEDICAL_HEALTH DESC NULLS LAST, MENTAL_HEALTH DESC NULLS LAST, OVERALL_HEALTH DESC NULLS LAST) AS _rn FROM health_rating WHERE participant_id IS NOT NULL) WHERE _rn = 1))
, originals AS (
  UNPIVOT (SELECT * FROM ratings) ON MEDICAL_HEALTH, MENTAL_HEALTH, OVERALL_HEALTH INTO NAME rating VALUE x
), draws AS (
  SELECT *, (('0x' || substr(md5('42|' || rating || '|1|' || participant_id), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496 AS u, (('0x' || substr(md5('42|' || rating || '|1|' || participant_id || '|1'), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496 AS u1, (('0x' || substr(md5('42|' || rating || '|1|' || participant_id || '|2'), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496 AS u2
  FROM originals
), masked AS (
  SELECT rating, 'none' AS method, x, x AS v FROM draws
  UNION ALL SELECT rating, 'round', x, round_even(x / 10.0, 0) * 10.0 FROM draws
  UNION ALL SELECT rating, 'laplace', x, x - sign(u - 0.5) * ln(1 - 2 * abs(u - 0.5)) FROM draws
  UNION ALL SELECT rating, 'gaussian', x, x + sqrt(-2 * ln(u1)) * cos(2 * pi() * u2) FROM draws
), known AS (
  SELECT rating, x AS o, count(*) AS n FROM originals GROUP BY rating, x
), gaps AS (
  SELECT m.rating, m.v, abs(o - m.v) AS gap, sum(n) AS near
  FROM (SELECT DISTINCT rating, v FROM masked) m JOIN known USING (rating) GROUP BY ALL
), nearest AS (
  SELECT rating, v, min(gap) AS gap, arg_min(near, gap) AS near FROM gaps GROUP BY ALL
)
SELECT rating, method, count(*) AS records, sum(CASE WHEN abs(x - v) = gap THEN 1.0::DOUBLE / near ELSE 0 END) AS expected_hits,
  expected_hits / records AS rate
FROM masked JOIN nearest USING (rating, v)
WHERE method = 'none' OR rating IN (SELECT rating FROM known GROUP BY rating HAVING count(*) > 25)
GROUP BY ALL
