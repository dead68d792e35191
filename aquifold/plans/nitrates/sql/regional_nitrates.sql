SELECT a.*
FROM {{groundwater_analyses}} a
JOIN {{points_in_planning_areas}} ON epsg = 4326 AND given_x = longitude AND given_y = latitude
WHERE code_param = '1340' AND code_bss IS NOT NULL AND sampled_at IS NOT NULL
