SELECT participant_id, nullif(dsm5_1_bl, -999) AS dsm5_1_bl, nullif(dsm5_2_bl, -999) AS dsm5_2_bl, nullif(dsm5_3_bl, -999) AS dsm5_3_bl, nullif(broad_psychpath4, -999) AS broad_psychpath4, nullif(broad_psychpath5, -999) AS broad_psychpath5, nullif(dsm5_6_bl, -999) AS dsm5_6_bl, nullif(dsm5_7_bl, -999) AS dsm5_7_bl, nullif(dsm5_8_bl, -999) AS dsm5_8_bl, nullif(broad_psychpath9, -999) AS broad_psychpath9, nullif(broad_psychpath10, -999) AS broad_psychpath10, nullif(dsm5_12_bl, -999) AS dsm5_12_bl, nullif(dsm5_13_bl, -999) AS dsm5_13_bl, nullif(dsm5_14_bl, -999) AS dsm5_14_bl, nullif(dsm5_15_bl, -999) AS dsm5_15_bl, nullif(broad_psychpath16, -999) AS broad_psychpath16, nullif(broad_psychpath17, -999) AS broad_psychpath17, nullif(dsm5_18_bl, -999) AS dsm5_18_bl, nullif(dsm5_19_bl, -999) AS dsm5_19_bl, nullif(broad_psychpath22, -999) AS broad_psychpath22, submitted_at FROM mental_health
