SELECT participant_id, CASE WHEN handedness IN ('Right', 'R') THEN 'right'
  WHEN handedness IN ('left ', 'Left', 'left') THEN 'left' ELSE handedness END AS handedness FROM participants
