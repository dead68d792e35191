SELECT IF(json_type(r, 'code_bss') IN ('OBJECT', 'ARRAY'), NULL, r ->> 'code_bss') AS code_bss,
       IF(json_type(r, 'code_param') IN ('OBJECT', 'ARRAY'), NULL, r ->> 'code_param') AS code_param,
       try_strptime(r ->> 'date_debut_prelevement', '%Y-%m-%dT%H:%M:%SZ') AS sampled_at,
       try_cast(r ->> 'resultat' AS DOUBLE) AS result, r ->> 'code_remarque' AS remark_code,
       nullif(try_cast(r ->> 'limite_quantification' AS DOUBLE), 'Infinity') AS loq,
       r ->> 'nom_commune_actuel' AS commune,
       r ->> 'num_departement' AS department,
       (r ->> 'longitude')::DOUBLE AS longitude, (r ->> 'latitude')::DOUBLE AS latitude,
       r ->> '$.reseau.code' AS network_code, r ->> '$.reseau.nom' AS network_name,
       r ->> 'date_debut_prelevement' AS sampled_text
FROM {{api_records}}
WHERE endpoint = 'qualite_nappes/analyses'
