-- The positions of all sites, results, operations and API records, as delivered.
SELECT 2154 AS epsg, coord_x AS given_x, coord_y AS given_y FROM monitoring_sites
UNION SELECT 2154, coordonnee_x, coordonnee_y FROM bio_results
UNION SELECT typ_code_epsg, pop_coordonnees_x, pop_coordonnees_y FROM fish_operations
UNION SELECT 4326, (r ->> 'longitude')::DOUBLE, (r ->> 'latitude')::DOUBLE FROM {{api_records}}
UNION SELECT 2154, (r ->> 'coordonnee_x')::DOUBLE, (r ->> 'coordonnee_y')::DOUBLE FROM {{api_records}}
