SELECT * FROM (
  SELECT 'alcohol_audit' AS source_table, CAST((SELECT count(*) FROM alcohol_audit) AS BIGINT) AS rows, CAST((SELECT count(*) FROM alcohol_audit) - (SELECT count(*) FROM (SELECT DISTINCT * FROM alcohol_audit)) AS BIGINT) AS exact_repeats, CAST((SELECT count(*) FROM alcohol_audit WHERE participant_id IS NULL) AS BIGINT) AS null_ids, CAST((SELECT count(*) FROM (SELECT participant_id FROM (SELECT DISTINCT * FROM alcohol_audit) WHERE participant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT) AS resubmitters
  UNION ALL SELECT 'health_history' AS source_table, CAST((SELECT count(*) FROM health_history) AS BIGINT) AS rows, CAST((SELECT count(*) FROM health_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM health_history)) AS BIGINT) AS exact_repeats, CAST((SELECT count(*) FROM health_history WHERE participant_id IS NULL) AS BIGINT) AS null_ids, CAST((SELECT count(*) FROM (SELECT participant_id FROM (SELECT DISTINCT * FROM health_history) WHERE participant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT) AS resubmitters
  UNION ALL SELECT 'mental_health' AS source_table, CAST((SELECT count(*) FROM mental_health) AS BIGINT) AS rows, CAST((SELECT count(*) FROM mental_health) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mental_health)) AS BIGINT) AS exact_repeats, CAST((SELECT count(*) FROM mental_health WHERE participant_id IS NULL) AS BIGINT) AS null_ids, CAST((SELECT count(*) FROM (SELECT participant_id FROM (SELECT DISTINCT * FROM mental_health) WHERE participant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT) AS resubmitters
  UNION ALL SELECT 'health_rating' AS source_table, CAST((SELECT count(*) FROM health_rating) AS BIGINT) AS rows, CAST((SELECT count(*) FROM health_rating) - (SELECT count(*) FROM (SELECT DISTINCT * FROM health_rating)) AS BIGINT) AS exact_repeats, CAST((SELECT count(*) FROM health_rating WHERE participant_id IS NULL) AS BIGINT) AS null_ids, CAST((SELECT count(*) FROM (SELECT participant_id FROM (SELECT DISTINCT * FROM health_rating) WHERE participant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT) AS resubmitters
  UNION ALL SELECT 'whodas' AS source_table, CAST((SELECT count(*) FROM whodas) AS BIGINT) AS rows, CAST((SELECT count(*) FROM whodas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM whodas)) AS BIGINT) AS exact_repeats, CAST((SELECT count(*) FROM whodas WHERE participant_id IS NULL) AS BIGINT) AS null_ids, CAST((SELECT count(*) FROM (SELECT participant_id FROM (SELECT DISTINCT * FROM whodas) WHERE participant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT) AS resubmitters
  UNION ALL SELECT 'demographics' AS source_table, CAST((SELECT count(*) FROM demographics) AS BIGINT) AS rows, CAST((SELECT count(*) FROM demographics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demographics)) AS BIGINT) AS exact_repeats, CAST((SELECT count(*) FROM demographics WHERE participant_id IS NULL) AS BIGINT) AS null_ids, CAST((SELECT count(*) FROM (SELECT participant_id FROM (SELECT DISTINCT * FROM demographics) WHERE participant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT) AS resubmitters
  UNION ALL SELECT 'bai' AS source_table, CAST((SELECT count(*) FROM bai) AS BIGINT) AS rows, CAST((SELECT count(*) FROM bai) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bai)) AS BIGINT) AS exact_repeats, CAST((SELECT count(*) FROM bai WHERE participant_id IS NULL) AS BIGINT) AS null_ids, CAST((SELECT count(*) FROM (SELECT participant_id FROM (SELECT DISTINCT * FROM bai) WHERE participant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT) AS resubmitters
  UNION ALL SELECT 'bdi' AS source_table, CAST((SELECT count(*) FROM bdi) AS BIGINT) AS rows, CAST((SELECT count(*) FROM bdi) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bdi)) AS BIGINT) AS exact_repeats, CAST((SELECT count(*) FROM bdi WHERE participant_id IS NULL) AS BIGINT) AS null_ids, CAST((SELECT count(*) FROM (SELECT participant_id FROM (SELECT DISTINCT * FROM bdi) WHERE participant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT) AS resubmitters
  UNION ALL SELECT 'ace' AS source_table, CAST((SELECT count(*) FROM ace) AS BIGINT) AS rows, CAST((SELECT count(*) FROM ace) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ace)) AS BIGINT) AS exact_repeats, CAST((SELECT count(*) FROM ace WHERE participant_id IS NULL) AS BIGINT) AS null_ids, CAST((SELECT count(*) FROM (SELECT participant_id FROM (SELECT DISTINCT * FROM ace) WHERE participant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT) AS resubmitters)
