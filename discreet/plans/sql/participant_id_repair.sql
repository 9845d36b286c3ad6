WITH ids AS (
  SELECT 'alcohol_audit' AS source_table, participant_id FROM alcohol_audit
  UNION ALL SELECT 'health_history' AS source_table, participant_id FROM health_history
  UNION ALL SELECT 'mental_health' AS source_table, participant_id FROM mental_health
  UNION ALL SELECT 'health_rating' AS source_table, participant_id FROM health_rating
  UNION ALL SELECT 'whodas' AS source_table, participant_id FROM whodas
  UNION ALL SELECT 'demographics' AS source_table, participant_id FROM demographics
  UNION ALL SELECT 'bai' AS source_table, participant_id FROM bai
  UNION ALL SELECT 'bdi' AS source_table, participant_id FROM bdi
  UNION ALL SELECT 'ace' AS source_table, participant_id FROM ace
), found AS (
  SELECT source_table, participant_id, count(*) AS "rows", lower(regexp_replace(participant_id, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS alike
  FROM ids WHERE participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants) GROUP BY ALL
), known AS (
  SELECT lower(regexp_replace(participant_id, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS alike, count(*) AS n, min(participant_id) AS id FROM participants GROUP BY ALL
)
SELECT source_table, participant_id, "rows", CASE WHEN n = 1 THEN id END AS repaired_id,
  CASE WHEN n = 1 THEN 'repaired' WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome
FROM found LEFT JOIN known USING (alike)
