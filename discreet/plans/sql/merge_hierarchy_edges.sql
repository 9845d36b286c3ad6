WITH merged AS (
  SELECT CASE WHEN h IN ('right (any form)', 'right') THEN 'right-handed' ELSE h END AS handedness
  FROM (SELECT CASE WHEN handedness IN ('Right', 'R') THEN 'right (any form)' ELSE handedness END AS h FROM participants))
SELECT DISTINCT * FROM (
  SELECT 'handedness' AS parent, 'right (any form)' AS child UNION ALL SELECT 'right (any form)', 'Right'
  UNION ALL SELECT 'right (any form)', 'R' UNION ALL SELECT 'handedness', 'right-handed'
  UNION ALL SELECT 'right-handed', 'right (any form)' UNION ALL SELECT 'right-handed', 'right'
  UNION ALL SELECT 'handedness', handedness FROM merged WHERE handedness IS NOT NULL)
