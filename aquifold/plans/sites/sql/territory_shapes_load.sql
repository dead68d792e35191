SELECT feature_id, couche AS layer, code, libelle AS label,
       count(DISTINCT part)::INT AS polygons,
       (count(DISTINCT (part, ring_no)) - count(DISTINCT part))::INT AS holes,
       count(*)::INT AS vertices,
       min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y,
       min(longitude) AS min_lon, min(latitude) AS min_lat, max(longitude) AS max_lon, max(latitude) AS max_lat
FROM {{given_vertices}} JOIN {{positions}} USING (epsg, given_x, given_y)
GROUP BY ALL
