WITH ids AS (
  SELECT DISTINCT participant_id, 'participants' AS src FROM participants WHERE participant_id IS NOT NULL
  UNION ALL SELECT DISTINCT participant_id, 'alcohol_audit' AS src FROM alcohol_audit WHERE participant_id IS NOT NULL
  UNION ALL SELECT DISTINCT participant_id, 'health_history' AS src FROM health_history WHERE participant_id IS NOT NULL
  UNION ALL SELECT DISTINCT participant_id, 'mental_health' AS src FROM mental_health WHERE participant_id IS NOT NULL
  UNION ALL SELECT DISTINCT participant_id, 'health_rating' AS src FROM health_rating WHERE participant_id IS NOT NULL
  UNION ALL SELECT DISTINCT participant_id, 'whodas' AS src FROM whodas WHERE participant_id IS NOT NULL
  UNION ALL SELECT DISTINCT participant_id, 'demographics' AS src FROM demographics WHERE participant_id IS NOT NULL
  UNION ALL SELECT DISTINCT participant_id, 'bai' AS src FROM bai WHERE participant_id IS NOT NULL
  UNION ALL SELECT DISTINCT participant_id, 'bdi' AS src FROM bdi WHERE participant_id IS NOT NULL
  UNION ALL SELECT DISTINCT participant_id, 'ace' AS src FROM ace WHERE participant_id IS NOT NULL)
SELECT CAST(sources AS INTEGER) AS sources, CAST(count(*) AS BIGINT) AS participants FROM (SELECT participant_id, count(*) AS sources FROM ids GROUP BY 1) GROUP BY 1
