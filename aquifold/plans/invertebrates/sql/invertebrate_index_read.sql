SELECT file_path, delivery_year, operation_code, site_code, sample_date, parameter_code, series, result, comment
FROM {{index_records}}
