SELECT feature_id, couche, code, part, ring_no, x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
FROM {{given_vertices}} JOIN {{positions}} USING (epsg, given_x, given_y)
WINDOW ring AS (PARTITION BY feature_id, part, ring_no ORDER BY vertex_no)
QUALIFY x2 IS NOT NULL
