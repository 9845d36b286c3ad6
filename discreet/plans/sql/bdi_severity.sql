WITH l AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, bdi_1 DESC NULLS LAST, bdi_2 DESC NULLS LAST, bdi_3 DESC NULLS LAST, bdi_4 DESC NULLS LAST, bdi_5 DESC NULLS LAST, bdi_6 DESC NULLS LAST, bdi_7 DESC NULLS LAST, bdi_8 DESC NULLS LAST, bdi_9 DESC NULLS LAST, bdi_10 DESC NULLS LAST, bdi_11 DESC NULLS LAST, bdi_12 DESC NULLS LAST, bdi_13 DESC NULLS LAST, bdi_14 DESC NULLS LAST, bdi_15 DESC NULLS LAST, bdi_16 DESC NULLS LAST, bdi_17 DESC NULLS LAST, bdi_18 DESC NULLS LAST, bdi_19 DESC NULLS LAST, bdi_20 DESC NULLS LAST, bdi_21 DESC NULLS LAST) AS _rn FROM bdi WHERE participant_id IS NOT NULL) WHERE _rn = 1)
SELECT participant_id, CAST(t AS INTEGER) AS bdi_total, CASE WHEN t BETWEEN 0 AND 13 THEN 'minimal' WHEN t BETWEEN 14 AND 19 THEN 'mild' WHEN t BETWEEN 20 AND 28 THEN 'moderate' WHEN t BETWEEN 29 AND 63 THEN 'severe' END AS bdi_severity
FROM (SELECT participant_id, coalesce(nullif(bdi_1, -999), 0) + coalesce(nullif(bdi_2, -999), 0) + coalesce(nullif(bdi_3, -999), 0) + coalesce(nullif(bdi_4, -999), 0) + coalesce(nullif(bdi_5, -999), 0) + coalesce(nullif(bdi_6, -999), 0) + coalesce(nullif(bdi_7, -999), 0) + coalesce(nullif(bdi_8, -999), 0) + coalesce(nullif(bdi_9, -999), 0) + coalesce(nullif(bdi_10, -999), 0) + coalesce(nullif(bdi_11, -999), 0) + coalesce(nullif(bdi_12, -999), 0) + coalesce(nullif(bdi_13, -999), 0) + coalesce(nullif(bdi_14, -999), 0) + coalesce(nullif(bdi_15, -999), 0) + coalesce(nullif(bdi_16, -999), 0) + coalesce(nullif(bdi_17, -999), 0) + coalesce(nullif(bdi_18, -999), 0) + coalesce(nullif(bdi_19, -999), 0) + coalesce(nullif(bdi_20, -999), 0) + coalesce(nullif(bdi_21, -999), 0) AS t FROM l)
