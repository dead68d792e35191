SELECT site_id, feature_id, s.code AS site_code, couche AS layer, p.code AS territory_code, p.libelle AS territory_label
FROM monitoring_sites s
LEFT JOIN (SELECT * FROM {{points_in_shapes}} WHERE epsg = 2154) p ON given_x = coord_x AND given_y = coord_y
