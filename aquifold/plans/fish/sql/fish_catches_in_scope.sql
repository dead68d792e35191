SELECT ope_id, lop_id, pop_id, station_code, year, pas_numero AS pass_number, esp_code_alternatif AS species_code,
       lop_effectif AS head_count, espece.nom_latin AS latin_name, espece.code_taxon AS taxon_code
FROM {{regional_operations}}
LEFT JOIN fish_lots USING (ope_id)
LEFT JOIN code_lists ON liste = 'espece' AND code = esp_code_alternatif
