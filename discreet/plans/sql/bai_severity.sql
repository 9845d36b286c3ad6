WITH l AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, bai_1 DESC NULLS LAST, bai_2 DESC NULLS LAST, bai_3 DESC NULLS LAST, bai_4 DESC NULLS LAST, bai_5 DESC NULLS LAST, bai_6 DESC NULLS LAST, bai_7 DESC NULLS LAST, bai_8 DESC NULLS LAST, bai_9 DESC NULLS LAST, bai_10 DESC NULLS LAST, bai_11 DESC NULLS LAST, bai_12 DESC NULLS LAST, bai_13 DESC NULLS LAST, bai_14 DESC NULLS LAST, bai_15 DESC NULLS LAST, bai_16 DESC NULLS LAST, bai_17 DESC NULLS LAST, bai_18 DESC NULLS LAST, bai_19 DESC NULLS LAST, bai_20 DESC NULLS LAST, bai_21 DESC NULLS LAST) AS _rn FROM bai WHERE participant_id IS NOT NULL) WHERE _rn = 1)
SELECT participant_id, CAST(t AS INTEGER) AS bai_total, CASE WHEN t BETWEEN 0 AND 7 THEN 'minimal' WHEN t BETWEEN 8 AND 15 THEN 'mild' WHEN t BETWEEN 16 AND 25 THEN 'moderate' WHEN t BETWEEN 26 AND 63 THEN 'severe' END AS bai_severity
FROM (SELECT participant_id, coalesce(nullif(bai_1, -999), 0) + coalesce(nullif(bai_2, -999), 0) + coalesce(nullif(bai_3, -999), 0) + coalesce(nullif(bai_4, -999), 0) + coalesce(nullif(bai_5, -999), 0) + coalesce(nullif(bai_6, -999), 0) + coalesce(nullif(bai_7, -999), 0) + coalesce(nullif(bai_8, -999), 0) + coalesce(nullif(bai_9, -999), 0) + coalesce(nullif(bai_10, -999), 0) + coalesce(nullif(bai_11, -999), 0) + coalesce(nullif(bai_12, -999), 0) + coalesce(nullif(bai_13, -999), 0) + coalesce(nullif(bai_14, -999), 0) + coalesce(nullif(bai_15, -999), 0) + coalesce(nullif(bai_16, -999), 0) + coalesce(nullif(bai_17, -999), 0) + coalesce(nullif(bai_18, -999), 0) + coalesce(nullif(bai_19, -999), 0) + coalesce(nullif(bai_20, -999), 0) + coalesce(nullif(bai_21, -999), 0) AS t FROM l)
