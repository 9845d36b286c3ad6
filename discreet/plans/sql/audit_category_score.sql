WITH latest_alcohol_audit AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, audit_q1 DESC NULLS LAST, audit_q2 DESC NULLS LAST, audit_q3 DESC NULLS LAST, audit_q4 DESC NULLS LAST, audit_q5 DESC NULLS LAST, audit_q6 DESC NULLS LAST, audit_q7 DESC NULLS LAST, audit_q8 DESC NULLS LAST, audit_q9 DESC NULLS LAST, audit_q10 DESC NULLS LAST) AS _rn FROM alcohol_audit WHERE participant_id IS NOT NULL) WHERE _rn = 1)
SELECT participant_id, CAST(CASE WHEN (coalesce(audit_q1, 0) + coalesce(audit_q2, 0) + coalesce(audit_q3, 0) + coalesce(audit_q4, 0) + coalesce(audit_q5, 0) + coalesce(audit_q6, 0) + coalesce(audit_q7, 0) + coalesce(audit_q8, 0) + coalesce(audit_q9, 0) + coalesce(audit_q10, 0)) BETWEEN 0 AND 7 THEN 0 WHEN (coalesce(audit_q1, 0) + coalesce(audit_q2, 0) + coalesce(audit_q3, 0) + coalesce(audit_q4, 0) + coalesce(audit_q5, 0) + coalesce(audit_q6, 0) + coalesce(audit_q7, 0) + coalesce(audit_q8, 0) + coalesce(audit_q9, 0) + coalesce(audit_q10, 0)) BETWEEN 8 AND 14 THEN 1 ELSE 3 END AS INTEGER) AS Audit_Category FROM latest_alcohol_audit
