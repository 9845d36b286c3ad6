SELECT value, CAST(row_number() OVER (ORDER BY first_at, first_id) - 1 AS INTEGER) AS code
FROM (SELECT handedness AS value, arg_min(enrolled_at, (enrolled_at, participant_id)) AS first_at,
             arg_min(participant_id, (enrolled_at, participant_id)) AS first_id
      FROM participants GROUP BY handedness)
