WITH documents AS (
    SELECT 'fish_operations' AS table_name, to_json(t) AS document FROM fish_operations t
    UNION ALL SELECT 'fish_lots', to_json(t) FROM fish_lots t
    UNION ALL SELECT 'code_lists', to_json(t) FROM code_lists t
),
cells AS (
    SELECT *, unnest(json_keys(document)) AS column_name, generate_subscripts(json_keys(document), 1)::INT AS column_no
    FROM documents
)
SELECT table_name, column_name, column_no, count(*) AS row_count,
       count(*) FILTER (json_type(document, '$.' || column_name) = 'NULL') AS null_count
FROM cells
GROUP BY ALL
