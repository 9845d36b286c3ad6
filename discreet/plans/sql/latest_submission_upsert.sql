SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, dsm5_1_bl DESC NULLS LAST, dsm5_2_bl DESC NULLS LAST, dsm5_3_bl DESC NULLS LAST, broad_psychpath4 DESC NULLS LAST, broad_psychpath5 DESC NULLS LAST, dsm5_6_bl DESC NULLS LAST, dsm5_7_bl DESC NULLS LAST, dsm5_8_bl DESC NULLS LAST, broad_psychpath9 DESC NULLS LAST, broad_psychpath10 DESC NULLS LAST, dsm5_12_bl DESC NULLS LAST, dsm5_13_bl DESC NULLS LAST, dsm5_14_bl DESC NULLS LAST, dsm5_15_bl DESC NULLS LAST, broad_psychpath16 DESC NULLS LAST, broad_psychpath17 DESC NULLS LAST, dsm5_18_bl DESC NULLS LAST, dsm5_19_bl DESC NULLS LAST, broad_psychpath22 DESC NULLS LAST) AS _rn FROM mental_health WHERE participant_id IS NOT NULL) WHERE _rn = 1
