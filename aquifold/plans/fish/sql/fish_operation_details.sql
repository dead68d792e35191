SELECT ope_id, year, strftime(ope_date, '%d/%m/%Y %H:%M') AS fished_at_text, station_code, pop_libelle AS point_label,
       longitude, latitude, pro_libelle AS protocol, mop_libelle AS means,
       (SELECT IF(count(pas_numero) = count(*), max(pas_numero), NULL)
        FROM fish_lots l WHERE l.ope_id = o.ope_id) AS passes,
       ope_surface_calculee AS area_m2, typologie AS river_type
FROM {{regional_operations}} o
JOIN {{positions}} ON epsg = typ_code_epsg AND given_x = pop_coordonnees_x AND given_y = pop_coordonnees_y
LEFT JOIN monitoring_sites ON code = station_code
