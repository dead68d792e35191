-- One row per record of both families, with its fields beside the header of its file.
WITH lines AS (
    SELECT * EXCLUDE (content, texts), generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line
    FROM (
        SELECT *, string_split(replace(decode(content), chr(13), ''), chr(10)) AS texts
        FROM delivery_files WHERE family IN ('indices', 'pressions') AND NOT starts_with(file_name, '~')
    )
),
parsed AS (
    SELECT *, [nullif(nullif(IF(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''), 'NA')
               FOR f IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM lines WHERE line <> ''
),
records AS (
    SELECT r.*, h.fields AS header FROM parsed r JOIN parsed h USING (file_path) WHERE h.line_no = 2 AND r.line_no > 2
)
SELECT *, year(period_start)::INT AS delivery_year,
       fields[list_position(header, 'CODE_OPERATION')] AS operation_code,
       format('{:0>8}', fields[list_position(header, 'CODE_STATION')]) AS site_code,
       try_strptime(fields[list_position(header, 'DATE')], '%d/%m/%Y')::DATE AS sample_date
FROM records
