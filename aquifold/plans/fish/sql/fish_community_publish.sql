SELECT p.ope_id, year, station_code, species_code, species_name, head_count, abundance_class, expected_class,
       c.ope_id AS scored_ope_id, score, score_class, metric, metric_value, metric_class, territory_type, territory_code
FROM {{published_population}} p
JOIN {{fish_index_classes}} c USING (station_code, year)
LEFT JOIN {{linked_territories}} ON code = station_code
