SELECT r ->> 'code_ouvrage' AS works_code, r ->> 'nom_ouvrage' AS works_name, r ->> 'nom_commune' AS commune,
       r ->> 'code_departement' AS department,
       (r ->> 'longitude')::DOUBLE AS longitude, (r ->> 'latitude')::DOUBLE AS latitude
FROM {{api_records}}
WHERE endpoint = 'prelevements/ouvrages' AND works_code IS NOT NULL
  AND department IN ('22', '29', '35', '44', '49', '50', '53', '56')
QUALIFY row_number() OVER (PARTITION BY works_code ORDER BY works_name, commune, department, longitude, latitude) = 1
