SELECT *, fields[4] AS parameter_code, fields[4] || ' - ' || fields[5] AS series,
       try_cast(fields[6] AS DOUBLE) AS result, fields[7] AS comment
FROM {{invertebrate_records}}
WHERE family = 'indices'
