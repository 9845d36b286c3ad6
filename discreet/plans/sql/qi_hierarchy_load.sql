WITH lines AS (SELECT DISTINCT attribute, value, levels FROM qi_hierarchy)
SELECT attribute, value, 0 AS level, value AS label FROM lines
UNION ALL
SELECT attribute, value, CAST(i AS INTEGER) AS level, levels[i] AS label FROM lines, range(1, 4) t(i) WHERE i <= len(levels)
