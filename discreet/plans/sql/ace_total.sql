WITH l AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, ace_1 DESC NULLS LAST, ace_2 DESC NULLS LAST, ace_3 DESC NULLS LAST, ace_4 DESC NULLS LAST, ace_5 DESC NULLS LAST, ace_6 DESC NULLS LAST, ace_7 DESC NULLS LAST, ace_8 DESC NULLS LAST, ace_9 DESC NULLS LAST, ace_10 DESC NULLS LAST) AS _rn FROM ace WHERE participant_id IS NOT NULL) WHERE _rn = 1)
SELECT participant_id, CAST(coalesce(nullif(ace_1, -999), 0) + coalesce(nullif(ace_2, -999), 0) + coalesce(nullif(ace_3, -999), 0) + coalesce(nullif(ace_4, -999), 0) + coalesce(nullif(ace_5, -999), 0) + coalesce(nullif(ace_6, -999), 0) + coalesce(nullif(ace_7, -999), 0) + coalesce(nullif(ace_8, -999), 0) + coalesce(nullif(ace_9, -999), 0) + coalesce(nullif(ace_10, -999), 0) AS INTEGER) AS ace_total FROM l
