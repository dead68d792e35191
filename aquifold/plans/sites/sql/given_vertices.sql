-- Every position of every shape, in the shape's own system.
WITH multipolygons AS (
    SELECT feature_id, couche, code, libelle, epsg,
           CASE geometrie ->> 'type'
               WHEN 'Polygon' THEN '[' || (geometrie ->> 'coordinates') || ']'
               WHEN 'MultiPolygon' THEN geometrie ->> 'coordinates'
           END::JSON::DOUBLE[][][][] AS polygons
    FROM territory_shapes
    WHERE epsg IN (2154, 4326)
),
polygons AS (SELECT * EXCLUDE (polygons), generate_subscripts(polygons, 1) AS part, unnest(polygons) AS rings
             FROM multipolygons),
rings AS (SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons),
positions AS (SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) AS vertex_no, unnest(ring) AS p FROM rings)
SELECT * EXCLUDE (p), p[1] AS given_x, p[2] AS given_y FROM positions
