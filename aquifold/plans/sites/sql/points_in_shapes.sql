-- Each delivered position with each shape that contains it, by counting the edges that an eastward ray crosses.
WITH rings AS (
    SELECT epsg, given_x, given_y, feature_id, part, ring_no,
           bool_or((x2 - x1) * (y - y1) = (x - x1) * (y2 - y1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_border,
           count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) & 1 = 1 AS enclosed
    FROM {{points_and_edges}}
    GROUP BY ALL
),
polygons AS (
    SELECT epsg, given_x, given_y, feature_id, part
    FROM rings
    GROUP BY ALL
    HAVING bool_or(ring_no = 1 AND (enclosed OR on_border)) AND NOT bool_or(ring_no > 1 AND enclosed AND NOT on_border)
)
SELECT DISTINCT p.epsg, given_x, given_y, feature_id, couche, code, libelle
FROM polygons p JOIN territory_shapes USING (feature_id)
