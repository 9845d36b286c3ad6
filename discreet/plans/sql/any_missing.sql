SELECT bool_or(participant_id IS NULL OR audit_q1 IS NULL OR audit_q2 IS NULL OR audit_q3 IS NULL OR audit_q4 IS NULL OR audit_q5 IS NULL OR audit_q6 IS NULL OR audit_q7 IS NULL OR audit_q8 IS NULL OR audit_q9 IS NULL OR audit_q10 IS NULL OR submitted_at IS NULL) AS has_missing FROM alcohol_audit
