WITH entries AS (SELECT file_name, k AS column_name, CAST(json_extract(body, '$."' || replace(k, '"', '\\"') || '"') AS VARCHAR) AS entry
FROM (SELECT file_name, body, unnest(json_keys(body)) AS k FROM data_dictionary
      WHERE try(json(body)) IS NOT NULL AND json_type(body) = 'OBJECT')),
cols AS (SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS position, column_name FROM (DESCRIBE demographics))
SELECT cols.column_name, cols.position, e.entry
FROM cols LEFT JOIN (SELECT column_name, entry FROM entries WHERE file_name = 'demographics.json') e USING (column_name)
