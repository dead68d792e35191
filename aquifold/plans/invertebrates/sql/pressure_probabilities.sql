SELECT * FROM (
    SELECT delivery_year, operation_code, site_code, sample_date, unnest(header[4:]) AS pressure_code,
           try_cast(unnest(fields[4:]) AS DOUBLE) AS result
    FROM {{invertebrate_records}} WHERE family = 'pressions'
)
WHERE result IS NOT NULL
