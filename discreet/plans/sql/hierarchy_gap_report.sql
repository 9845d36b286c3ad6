WITH latest AS (
  SELECT * FROM demographics WHERE participant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, AGE DESC NULLS LAST, GENDER DESC NULLS LAST,
    RACE_1 DESC NULLS LAST, EDUCATION DESC NULLS LAST, MARITAL_STATUS DESC NULLS LAST, EMPLOYMENT DESC NULLS LAST) = 1
), answers AS (
  SELECT attribute, code
  FROM latest UNPIVOT INCLUDE NULLS (code FOR attribute IN (AGE, GENDER, RACE_1, EDUCATION, MARITAL_STATUS, EMPLOYMENT))
), people AS (
  SELECT attribute, nullif(code, -999)::VARCHAR AS value, (SELECT count(*) FROM latest) AS everyone FROM answers
  UNION ALL SELECT 'handedness', handedness, (SELECT count(*) FROM participants) FROM participants
)
SELECT attribute, value, count(*) AS participants, 100.0::DOUBLE * count(*) / any_value(everyone) AS pct
FROM people p
WHERE NOT EXISTS (SELECT 1 FROM qi_hierarchy h WHERE h.attribute = p.attribute AND h.value = p.value)
GROUP BY ALL
