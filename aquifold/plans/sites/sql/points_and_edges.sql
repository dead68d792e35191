-- Each delivered position beside all edges of each shape whose bounding box, widened by a metre, holds it.
WITH boxes AS (
    SELECT feature_id, min(x1) - 1 AS west, max(x1) + 1 AS east, min(y1) - 1 AS south, max(y1) + 1 AS north
    FROM {{shape_edges}} GROUP BY feature_id
),
candidates AS MATERIALIZED (
    SELECT epsg, given_x, given_y, x, y, feature_id
    FROM {{given_points}}
    JOIN {{positions}} USING (epsg, given_x, given_y)
    JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
)
SELECT * FROM candidates JOIN {{shape_edges}} USING (feature_id)
