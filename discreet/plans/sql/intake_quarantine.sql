SELECT * FROM (
SELECT 'alcohol_audit' AS source_table, participant_id, submitted_at,
  list_sort(list_filter([CASE WHEN participant_id IS NULL THEN 'null_id' END,
    CASE WHEN participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants WHERE participant_id IS NOT NULL) THEN 'unknown_id' END,
    CASE WHEN submitted_at IS NULL THEN 'null_time' END,
    CASE WHEN (audit_q1 IS NOT NULL AND audit_q1 != -999 AND (audit_q1 < 0 OR audit_q1 > 4)) OR (audit_q2 IS NOT NULL AND audit_q2 != -999 AND (audit_q2 < 0 OR audit_q2 > 4)) OR (audit_q3 IS NOT NULL AND audit_q3 != -999 AND (audit_q3 < 0 OR audit_q3 > 4)) OR (audit_q4 IS NOT NULL AND audit_q4 != -999 AND (audit_q4 < 0 OR audit_q4 > 4)) OR (audit_q5 IS NOT NULL AND audit_q5 != -999 AND (audit_q5 < 0 OR audit_q5 > 4)) OR (audit_q6 IS NOT NULL AND audit_q6 != -999 AND (audit_q6 < 0 OR audit_q6 > 4)) OR (audit_q7 IS NOT NULL AND audit_q7 != -999 AND (audit_q7 < 0 OR audit_q7 > 4)) OR (audit_q8 IS NOT NULL AND audit_q8 != -999 AND (audit_q8 < 0 OR audit_q8 > 4)) OR (audit_q9 IS NOT NULL AND audit_q9 != -999 AND (audit_q9 < 0 OR audit_q9 > 4)) OR (audit_q10 IS NOT NULL AND audit_q10 != -999 AND (audit_q10 < 0 OR audit_q10 > 4)) THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM alcohol_audit
UNION ALL
SELECT 'health_history' AS source_table, participant_id, submitted_at,
  list_sort(list_filter([CASE WHEN participant_id IS NULL THEN 'null_id' END,
    CASE WHEN participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants WHERE participant_id IS NOT NULL) THEN 'unknown_id' END,
    CASE WHEN submitted_at IS NULL THEN 'null_time' END,
    CASE WHEN (nimh_rv_clinhx_01 IS NOT NULL AND nimh_rv_clinhx_01 != -999 AND (nimh_rv_clinhx_01 < 0 OR nimh_rv_clinhx_01 > 6)) OR (nimh_rv_clinhx_01_2 IS NOT NULL AND nimh_rv_clinhx_01_2 != -999 AND (nimh_rv_clinhx_01_2 < 0 OR nimh_rv_clinhx_01_2 > 6)) OR (nimh_rv_clinhx_01_3 IS NOT NULL AND nimh_rv_clinhx_01_3 != -999 AND (nimh_rv_clinhx_01_3 < 0 OR nimh_rv_clinhx_01_3 > 6)) OR (nimh_rv_clinhx_01_4 IS NOT NULL AND nimh_rv_clinhx_01_4 != -999 AND (nimh_rv_clinhx_01_4 < 0 OR nimh_rv_clinhx_01_4 > 6)) OR (nimh_rv_clinhx_01_5 IS NOT NULL AND nimh_rv_clinhx_01_5 != -999 AND (nimh_rv_clinhx_01_5 < 0 OR nimh_rv_clinhx_01_5 > 6)) OR (nimh_rv_clinhx_07 IS NOT NULL AND nimh_rv_clinhx_07 != -999 AND (nimh_rv_clinhx_07 < 0 OR nimh_rv_clinhx_07 > 6)) OR (nimh_rv_clinhx_08 IS NOT NULL AND nimh_rv_clinhx_08 != -999 AND (nimh_rv_clinhx_08 < 0 OR nimh_rv_clinhx_08 > 6)) OR (nimh_rv_clinhx_09 IS NOT NULL AND nimh_rv_clinhx_09 != -999 AND (nimh_rv_clinhx_09 < 0 OR nimh_rv_clinhx_09 > 6)) OR (nimh_rv_clinhx_10 IS NOT NULL AND nimh_rv_clinhx_10 != -999 AND (nimh_rv_clinhx_10 < 0 OR nimh_rv_clinhx_10 > 6)) OR (nimh_rv_clinhx_11 IS NOT NULL AND nimh_rv_clinhx_11 != -999 AND (nimh_rv_clinhx_11 < 0 OR nimh_rv_clinhx_11 > 6)) OR (nimh_rv_clinhx_12 IS NOT NULL AND nimh_rv_clinhx_12 != -999 AND (nimh_rv_clinhx_12 < 0 OR nimh_rv_clinhx_12 > 6)) OR (nimh_rv_clinhx_13 IS NOT NULL AND nimh_rv_clinhx_13 != -999 AND (nimh_rv_clinhx_13 < 0 OR nimh_rv_clinhx_13 > 6)) OR (nimh_rv_clinhx_14 IS NOT NULL AND nimh_rv_clinhx_14 != -999 AND (nimh_rv_clinhx_14 < 0 OR nimh_rv_clinhx_14 > 6)) OR (nimh_rv_clinhx_15 IS NOT NULL AND nimh_rv_clinhx_15 != -999 AND (nimh_rv_clinhx_15 < 0 OR nimh_rv_clinhx_15 > 6)) OR (nimh_rv_clinhx_16 IS NOT NULL AND nimh_rv_clinhx_16 != -999 AND (nimh_rv_clinhx_16 < 0 OR nimh_rv_clinhx_16 > 6)) OR (nimh_rv_clinhx_17 IS NOT NULL AND nimh_rv_clinhx_17 != -999 AND (nimh_rv_clinhx_17 < 0 OR nimh_rv_clinhx_17 > 6)) OR (nimh_rv_clinhx_18 IS NOT NULL AND nimh_rv_clinhx_18 != -999 AND (nimh_rv_clinhx_18 < 0 OR nimh_rv_clinhx_18 > 6)) OR (nimh_rv_clinhx_19 IS NOT NULL AND nimh_rv_clinhx_19 != -999 AND (nimh_rv_clinhx_19 < 0 OR nimh_rv_clinhx_19 > 6)) OR (nimh_rv_clinhx_20 IS NOT NULL AND nimh_rv_clinhx_20 != -999 AND (nimh_rv_clinhx_20 < 0 OR nimh_rv_clinhx_20 > 6)) OR (nimh_rv_clinhx_21 IS NOT NULL AND nimh_rv_clinhx_21 != -999 AND (nimh_rv_clinhx_21 < 0 OR nimh_rv_clinhx_21 > 6)) OR (nimh_rv_clinhx_22 IS NOT NULL AND nimh_rv_clinhx_22 != -999 AND (nimh_rv_clinhx_22 < 0 OR nimh_rv_clinhx_22 > 6)) OR (nimh_rv_clinhx_23 IS NOT NULL AND nimh_rv_clinhx_23 != -999 AND (nimh_rv_clinhx_23 < 0 OR nimh_rv_clinhx_23 > 6)) OR (nimh_rv_clinhx_24 IS NOT NULL AND nimh_rv_clinhx_24 != -999 AND (nimh_rv_clinhx_24 < 0 OR nimh_rv_clinhx_24 > 6)) OR (CLIN_HX_STOMACH IS NOT NULL AND CLIN_HX_STOMACH != -999 AND (CLIN_HX_STOMACH < 0 OR CLIN_HX_STOMACH > 6)) THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM health_history
UNION ALL
SELECT 'mental_health' AS source_table, participant_id, submitted_at,
  list_sort(list_filter([CASE WHEN participant_id IS NULL THEN 'null_id' END,
    CASE WHEN participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants WHERE participant_id IS NOT NULL) THEN 'unknown_id' END,
    CASE WHEN submitted_at IS NULL THEN 'null_time' END,
    CASE WHEN (dsm5_1_bl IS NOT NULL AND dsm5_1_bl != -999 AND (dsm5_1_bl < 0 OR dsm5_1_bl > 4)) OR (dsm5_2_bl IS NOT NULL AND dsm5_2_bl != -999 AND (dsm5_2_bl < 0 OR dsm5_2_bl > 4)) OR (dsm5_3_bl IS NOT NULL AND dsm5_3_bl != -999 AND (dsm5_3_bl < 0 OR dsm5_3_bl > 4)) OR (broad_psychpath4 IS NOT NULL AND broad_psychpath4 != -999 AND (broad_psychpath4 < 0 OR broad_psychpath4 > 4)) OR (broad_psychpath5 IS NOT NULL AND broad_psychpath5 != -999 AND (broad_psychpath5 < 0 OR broad_psychpath5 > 4)) OR (dsm5_6_bl IS NOT NULL AND dsm5_6_bl != -999 AND (dsm5_6_bl < 0 OR dsm5_6_bl > 4)) OR (dsm5_7_bl IS NOT NULL AND dsm5_7_bl != -999 AND (dsm5_7_bl < 0 OR dsm5_7_bl > 4)) OR (dsm5_8_bl IS NOT NULL AND dsm5_8_bl != -999 AND (dsm5_8_bl < 0 OR dsm5_8_bl > 4)) OR (broad_psychpath9 IS NOT NULL AND broad_psychpath9 != -999 AND (broad_psychpath9 < 0 OR broad_psychpath9 > 4)) OR (broad_psychpath10 IS NOT NULL AND broad_psychpath10 != -999 AND (broad_psychpath10 < 0 OR broad_psychpath10 > 4)) OR (dsm5_12_bl IS NOT NULL AND dsm5_12_bl != -999 AND (dsm5_12_bl < 0 OR dsm5_12_bl > 4)) OR (dsm5_13_bl IS NOT NULL AND dsm5_13_bl != -999 AND (dsm5_13_bl < 0 OR dsm5_13_bl > 4)) OR (dsm5_14_bl IS NOT NULL AND dsm5_14_bl != -999 AND (dsm5_14_bl < 0 OR dsm5_14_bl > 4)) OR (dsm5_15_bl IS NOT NULL AND dsm5_15_bl != -999 AND (dsm5_15_bl < 0 OR dsm5_15_bl > 4)) OR (broad_psychpath16 IS NOT NULL AND broad_psychpath16 != -999 AND (broad_psychpath16 < 0 OR broad_psychpath16 > 4)) OR (broad_psychpath17 IS NOT NULL AND broad_psychpath17 != -999 AND (broad_psychpath17 < 0 OR broad_psychpath17 > 4)) OR (dsm5_18_bl IS NOT NULL AND dsm5_18_bl != -999 AND (dsm5_18_bl < 0 OR dsm5_18_bl > 4)) OR (dsm5_19_bl IS NOT NULL AND dsm5_19_bl != -999 AND (dsm5_19_bl < 0 OR dsm5_19_bl > 4)) OR (broad_psychpath22 IS NOT NULL AND broad_psychpath22 != -999 AND (broad_psychpath22 < 0 OR broad_psychpath22 > 4)) THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM mental_health
UNION ALL
SELECT 'health_rating' AS source_table, participant_id, submitted_at,
  list_sort(list_filter([CASE WHEN participant_id IS NULL THEN 'null_id' END,
    CASE WHEN participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants WHERE participant_id IS NOT NULL) THEN 'unknown_id' END,
    CASE WHEN submitted_at IS NULL THEN 'null_time' END,
    CASE WHEN (MEDICAL_HEALTH IS NOT NULL AND MEDICAL_HEALTH != -999 AND (MEDICAL_HEALTH < 0 OR MEDICAL_HEALTH > 100 OR isnan(MEDICAL_HEALTH))) OR (MENTAL_HEALTH IS NOT NULL AND MENTAL_HEALTH != -999 AND (MENTAL_HEALTH < 0 OR MENTAL_HEALTH > 100 OR isnan(MENTAL_HEALTH))) OR (OVERALL_HEALTH IS NOT NULL AND OVERALL_HEALTH != -999 AND (OVERALL_HEALTH < 0 OR OVERALL_HEALTH > 100 OR isnan(OVERALL_HEALTH))) THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM health_rating
UNION ALL
SELECT 'whodas' AS source_table, participant_id, submitted_at,
  list_sort(list_filter([CASE WHEN participant_id IS NULL THEN 'null_id' END,
    CASE WHEN participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants WHERE participant_id IS NOT NULL) THEN 'unknown_id' END,
    CASE WHEN submitted_at IS NULL THEN 'null_time' END,
    CASE WHEN (who_s1 IS NOT NULL AND who_s1 != -999 AND (who_s1 < 0 OR who_s1 > 4)) OR (who_s2 IS NOT NULL AND who_s2 != -999 AND (who_s2 < 0 OR who_s2 > 4)) OR (who_s3 IS NOT NULL AND who_s3 != -999 AND (who_s3 < 0 OR who_s3 > 4)) OR (who_s4 IS NOT NULL AND who_s4 != -999 AND (who_s4 < 0 OR who_s4 > 4)) OR (who_s5 IS NOT NULL AND who_s5 != -999 AND (who_s5 < 0 OR who_s5 > 4)) OR (who_s6 IS NOT NULL AND who_s6 != -999 AND (who_s6 < 0 OR who_s6 > 4)) OR (who_s7 IS NOT NULL AND who_s7 != -999 AND (who_s7 < 0 OR who_s7 > 4)) OR (who_s8 IS NOT NULL AND who_s8 != -999 AND (who_s8 < 0 OR who_s8 > 4)) OR (who_s9 IS NOT NULL AND who_s9 != -999 AND (who_s9 < 0 OR who_s9 > 4)) OR (who_s10 IS NOT NULL AND who_s10 != -999 AND (who_s10 < 0 OR who_s10 > 4)) OR (who_s11 IS NOT NULL AND who_s11 != -999 AND (who_s11 < 0 OR who_s11 > 4)) OR (who_s12 IS NOT NULL AND who_s12 != -999 AND (who_s12 < 0 OR who_s12 > 4)) OR (who_h1 IS NOT NULL AND who_h1 != -999 AND (who_h1 < 0 OR who_h1 > 30)) OR (who_h2 IS NOT NULL AND who_h2 != -999 AND (who_h2 < 0 OR who_h2 > 30)) OR (who_h3 IS NOT NULL AND who_h3 != -999 AND (who_h3 < 0 OR who_h3 > 30)) THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM whodas
UNION ALL
SELECT 'bai' AS source_table, participant_id, submitted_at,
  list_sort(list_filter([CASE WHEN participant_id IS NULL THEN 'null_id' END,
    CASE WHEN participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants WHERE participant_id IS NOT NULL) THEN 'unknown_id' END,
    CASE WHEN submitted_at IS NULL THEN 'null_time' END,
    CASE WHEN (bai_1 IS NOT NULL AND bai_1 != -999 AND (bai_1 < 0 OR bai_1 > 3)) OR (bai_2 IS NOT NULL AND bai_2 != -999 AND (bai_2 < 0 OR bai_2 > 3)) OR (bai_3 IS NOT NULL AND bai_3 != -999 AND (bai_3 < 0 OR bai_3 > 3)) OR (bai_4 IS NOT NULL AND bai_4 != -999 AND (bai_4 < 0 OR bai_4 > 3)) OR (bai_5 IS NOT NULL AND bai_5 != -999 AND (bai_5 < 0 OR bai_5 > 3)) OR (bai_6 IS NOT NULL AND bai_6 != -999 AND (bai_6 < 0 OR bai_6 > 3)) OR (bai_7 IS NOT NULL AND bai_7 != -999 AND (bai_7 < 0 OR bai_7 > 3)) OR (bai_8 IS NOT NULL AND bai_8 != -999 AND (bai_8 < 0 OR bai_8 > 3)) OR (bai_9 IS NOT NULL AND bai_9 != -999 AND (bai_9 < 0 OR bai_9 > 3)) OR (bai_10 IS NOT NULL AND bai_10 != -999 AND (bai_10 < 0 OR bai_10 > 3)) OR (bai_11 IS NOT NULL AND bai_11 != -999 AND (bai_11 < 0 OR bai_11 > 3)) OR (bai_12 IS NOT NULL AND bai_12 != -999 AND (bai_12 < 0 OR bai_12 > 3)) OR (bai_13 IS NOT NULL AND bai_13 != -999 AND (bai_13 < 0 OR bai_13 > 3)) OR (bai_14 IS NOT NULL AND bai_14 != -999 AND (bai_14 < 0 OR bai_14 > 3)) OR (bai_15 IS NOT NULL AND bai_15 != -999 AND (bai_15 < 0 OR bai_15 > 3)) OR (bai_16 IS NOT NULL AND bai_16 != -999 AND (bai_16 < 0 OR bai_16 > 3)) OR (bai_17 IS NOT NULL AND bai_17 != -999 AND (bai_17 < 0 OR bai_17 > 3)) OR (bai_18 IS NOT NULL AND bai_18 != -999 AND (bai_18 < 0 OR bai_18 > 3)) OR (bai_19 IS NOT NULL AND bai_19 != -999 AND (bai_19 < 0 OR bai_19 > 3)) OR (bai_20 IS NOT NULL AND bai_20 != -999 AND (bai_20 < 0 OR bai_20 > 3)) OR (bai_21 IS NOT NULL AND bai_21 != -999 AND (bai_21 < 0 OR bai_21 > 3)) THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM bai
UNION ALL
SELECT 'bdi' AS source_table, participant_id, submitted_at,
  list_sort(list_filter([CASE WHEN participant_id IS NULL THEN 'null_id' END,
    CASE WHEN participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants WHERE participant_id IS NOT NULL) THEN 'unknown_id' END,
    CASE WHEN submitted_at IS NULL THEN 'null_time' END,
    CASE WHEN (bdi_1 IS NOT NULL AND bdi_1 != -999 AND (bdi_1 < 0 OR bdi_1 > 3)) OR (bdi_2 IS NOT NULL AND bdi_2 != -999 AND (bdi_2 < 0 OR bdi_2 > 3)) OR (bdi_3 IS NOT NULL AND bdi_3 != -999 AND (bdi_3 < 0 OR bdi_3 > 3)) OR (bdi_4 IS NOT NULL AND bdi_4 != -999 AND (bdi_4 < 0 OR bdi_4 > 3)) OR (bdi_5 IS NOT NULL AND bdi_5 != -999 AND (bdi_5 < 0 OR bdi_5 > 3)) OR (bdi_6 IS NOT NULL AND bdi_6 != -999 AND (bdi_6 < 0 OR bdi_6 > 3)) OR (bdi_7 IS NOT NULL AND bdi_7 != -999 AND (bdi_7 < 0 OR bdi_7 > 3)) OR (bdi_8 IS NOT NULL AND bdi_8 != -999 AND (bdi_8 < 0 OR bdi_8 > 3)) OR (bdi_9 IS NOT NULL AND bdi_9 != -999 AND (bdi_9 < 0 OR bdi_9 > 3)) OR (bdi_10 IS NOT NULL AND bdi_10 != -999 AND (bdi_10 < 0 OR bdi_10 > 3)) OR (bdi_11 IS NOT NULL AND bdi_11 != -999 AND (bdi_11 < 0 OR bdi_11 > 3)) OR (bdi_12 IS NOT NULL AND bdi_12 != -999 AND (bdi_12 < 0 OR bdi_12 > 3)) OR (bdi_13 IS NOT NULL AND bdi_13 != -999 AND (bdi_13 < 0 OR bdi_13 > 3)) OR (bdi_14 IS NOT NULL AND bdi_14 != -999 AND (bdi_14 < 0 OR bdi_14 > 3)) OR (bdi_15 IS NOT NULL AND bdi_15 != -999 AND (bdi_15 < 0 OR bdi_15 > 3)) OR (bdi_16 IS NOT NULL AND bdi_16 != -999 AND (bdi_16 < 0 OR bdi_16 > 3)) OR (bdi_17 IS NOT NULL AND bdi_17 != -999 AND (bdi_17 < 0 OR bdi_17 > 3)) OR (bdi_18 IS NOT NULL AND bdi_18 != -999 AND (bdi_18 < 0 OR bdi_18 > 3)) OR (bdi_19 IS NOT NULL AND bdi_19 != -999 AND (bdi_19 < 0 OR bdi_19 > 3)) OR (bdi_20 IS NOT NULL AND bdi_20 != -999 AND (bdi_20 < 0 OR bdi_20 > 3)) OR (bdi_21 IS NOT NULL AND bdi_21 != -999 AND (bdi_21 < 0 OR bdi_21 > 3)) THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM bdi
UNION ALL
SELECT 'ace' AS source_table, participant_id, submitted_at,
  list_sort(list_filter([CASE WHEN participant_id IS NULL THEN 'null_id' END,
    CASE WHEN participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants WHERE participant_id IS NOT NULL) THEN 'unknown_id' END,
    CASE WHEN submitted_at IS NULL THEN 'null_time' END,
    CASE WHEN (ace_1 IS NOT NULL AND ace_1 != -999 AND (ace_1 < 0 OR ace_1 > 1)) OR (ace_2 IS NOT NULL AND ace_2 != -999 AND (ace_2 < 0 OR ace_2 > 1)) OR (ace_3 IS NOT NULL AND ace_3 != -999 AND (ace_3 < 0 OR ace_3 > 1)) OR (ace_4 IS NOT NULL AND ace_4 != -999 AND (ace_4 < 0 OR ace_4 > 1)) OR (ace_5 IS NOT NULL AND ace_5 != -999 AND (ace_5 < 0 OR ace_5 > 1)) OR (ace_6 IS NOT NULL AND ace_6 != -999 AND (ace_6 < 0 OR ace_6 > 1)) OR (ace_7 IS NOT NULL AND ace_7 != -999 AND (ace_7 < 0 OR ace_7 > 1)) OR (ace_8 IS NOT NULL AND ace_8 != -999 AND (ace_8 < 0 OR ace_8 > 1)) OR (ace_9 IS NOT NULL AND ace_9 != -999 AND (ace_9 < 0 OR ace_9 > 1)) OR (ace_10 IS NOT NULL AND ace_10 != -999 AND (ace_10 < 0 OR ace_10 > 1)) THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM ace
UNION ALL
SELECT 'demographics' AS source_table, participant_id, submitted_at,
  list_sort(list_filter([CASE WHEN participant_id IS NULL THEN 'null_id' END,
    CASE WHEN participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants WHERE participant_id IS NOT NULL) THEN 'unknown_id' END,
    CASE WHEN submitted_at IS NULL THEN 'null_time' END,
    CASE WHEN FALSE THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM demographics
) WHERE len(reasons) > 0
