WITH patterns AS (
    SELECT [name FOR name IN json_keys(document) IF json_type(document, '$.' || name) = 'NULL'] AS names
    FROM (SELECT to_json(line) AS document FROM lab_analyses line)
)
SELECT coalesce(array_to_string(names, ','), '') AS missing_columns, len(names)::INT AS missing_count,
       count(*) AS row_count
FROM patterns
GROUP BY ALL
