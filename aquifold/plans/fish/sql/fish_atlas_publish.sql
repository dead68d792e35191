SELECT ope_id, year, ope_date AS fished_at, station_code, species_code, head_count, ope_surface_calculee AS area_m2,
       species_name, espece.nom_latin AS latin_name, espece.code_taxon AS taxon_code, espece.lien AS taxon_link,
       espece.liste_rouge AS red_list, libelle AS site_label, longitude_wgs84 AS longitude, latitude_wgs84 AS latitude,
       territory_type, territory_code, territory_label
FROM {{published_population}}
JOIN fish_operations USING (ope_id)
LEFT JOIN (FROM monitoring_sites JOIN {{linked_territories}} USING (code)) ON code = station_code
