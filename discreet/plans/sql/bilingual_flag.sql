WITH latest_demographics AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC NULLS LAST, AGE DESC NULLS LAST, GENDER DESC NULLS LAST, RACE_1 DESC NULLS LAST, EDUCATION DESC NULLS LAST, MARITAL_STATUS DESC NULLS LAST, EMPLOYMENT DESC NULLS LAST, LANGUAGE DESC NULLS LAST, OTHER_LANGUAGE DESC NULLS LAST, HOUSEHOLD_SIZE DESC NULLS LAST) AS _rn FROM demographics WHERE participant_id IS NOT NULL) WHERE _rn = 1),
lang AS (SELECT participant_id, lang, other,
         regexp_split_to_array(lang, '\s+and\s+|,\s*|/\s*') AS parts
  FROM (SELECT participant_id, nullif(CASE WHEN regexp_replace(lower(LANGUAGE), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') IN ('englush', 'enlgish', 'engliash', 'englich') THEN 'english' ELSE regexp_replace(lower(LANGUAGE), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') END, '-999') AS lang,
               CASE WHEN regexp_matches(regexp_replace(lower(CASE WHEN OTHER_LANGUAGE = '-999' THEN NULL ELSE OTHER_LANGUAGE END), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '\b(no|none|na|ga)\b') THEN NULL ELSE regexp_replace(lower(CASE WHEN OTHER_LANGUAGE = '-999' THEN NULL ELSE OTHER_LANGUAGE END), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') END AS other
        FROM latest_demographics))
SELECT participant_id, CAST(CASE WHEN CASE WHEN regexp_replace(parts[1], '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') = 'the english as she is spoken' THEN 'english' ELSE regexp_replace(parts[1], '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') END = 'english' AND parts[2] IS NULL AND other IS NULL THEN 0 ELSE 1 END AS INTEGER) AS BILINGUAL FROM lang
