SELECT DISTINCT r ->> 'code_ouvrage' AS works_code, try_cast(r ->> 'date_prelevement' AS DATE) AS withdrawal_date,
       (r ->> 'volume')::DOUBLE AS volume, r ->> '$.usage.code' AS usage_code
FROM {{api_records}}
WHERE endpoint = 'prelevements/chroniques' AND withdrawal_date IS NOT NULL
