SELECT r ->> 'code_bss' AS code_bss, r ->> 'bss_id' AS bss_id, (r ->> 'x')::DOUBLE AS x, (r ->> 'y')::DOUBLE AS y
FROM {{api_records}}
WHERE endpoint = 'niveaux_nappes/stations'
