WITH answers AS (
  SELECT participant_id, 'nimh_rv_clinhx_02' AS question, nimh_rv_clinhx_02 AS text FROM health_history
  UNION ALL SELECT participant_id, 'LANGUAGE', LANGUAGE FROM demographics
  UNION ALL SELECT participant_id, 'OTHER_LANGUAGE', OTHER_LANGUAGE FROM demographics
), used AS (
  SELECT question, participant_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM answers WHERE text <> '-999'
), common AS (
  SELECT question, list(word) AS words FROM (
    SELECT question, word FROM used GROUP BY question, word HAVING count(DISTINCT participant_id) >= 15
  ) GROUP BY question
), parts AS (
  SELECT participant_id, question, coalesce(words, []) AS words, regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}]+') AS parts
  FROM answers LEFT JOIN common USING (question) WHERE text <> '-999'
), marked AS (
  SELECT participant_id, question, parts,
    list_transform(parts, lambda p: regexp_matches(p, '^[\p{L}\p{M}\p{Nd}]') AND NOT list_contains(words, lower(p))) AS rare
  FROM parts
)
SELECT participant_id, question,
  coalesce(array_to_string(list_transform(list_zip(parts, rare), lambda x: CASE WHEN x[2] THEN '*' ELSE x[1] END), ''), '') AS text,
  CAST(len(list_filter(rare, lambda r: r)) AS INTEGER) AS hidden
FROM marked
