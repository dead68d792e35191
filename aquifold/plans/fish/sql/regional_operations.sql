WITH borders AS (
    SELECT epsg, given_x, given_y, x - x1 AS dx, y - y1 AS dy, x2 - x1 AS ex, y2 - y1 AS ey,
           least(1, greatest(0, (dx * ex + dy * ey) / (ex * ex + ey * ey))) AS t
    FROM {{points_and_edges}}
    WHERE couche = 'DEPARTEMENT' AND code IN ('22', '29', '35', '56')
),
in_scope AS (
    SELECT epsg, given_x, given_y FROM borders WHERE sqrt(pow(dx - t * ex, 2) + pow(dy - t * ey, 2)) <= 0.01
    UNION
    SELECT epsg, given_x, given_y FROM {{points_in_shapes}}
    WHERE couche = 'SAGE' OR couche = 'DEPARTEMENT' AND code IN ('22', '29', '35', '56')
)
SELECT *, year(ope_date)::INT AS year, sta_code_sandre AS station_code
FROM fish_operations
SEMI JOIN in_scope ON epsg = typ_code_epsg AND given_x = pop_coordonnees_x AND given_y = pop_coordonnees_y
