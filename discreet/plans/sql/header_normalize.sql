SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS position, column_name AS source_name,
       trim(split_part(column_name, ',', 1)) AS name
FROM (DESCRIBE mental_health)
