SELECT operation_code, parameter_code, site_code, sample_date, result, file_path
FROM {{index_records}}
WHERE operation_code IS NOT NULL AND parameter_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY operation_code, parameter_code ORDER BY received_at DESC, file_path DESC, line_no DESC) = 1
