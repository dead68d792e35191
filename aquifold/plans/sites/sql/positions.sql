-- Every position that occurs in a raw table, in both systems. Latitude is found by fixed-point iteration.
WITH given AS (
    SELECT epsg, given_x, given_y FROM {{given_vertices}}
    UNION SELECT * FROM {{given_points}}
)
SELECT epsg, given_x, given_y,
       IF(epsg = 2154, given_x, xs + radius * sin(n * radians(given_x - 3))) AS x,
       IF(epsg = 2154, given_y, ys - radius * cos(n * radians(given_x - 3))) AS y,
       IF(epsg = 4326, given_x, 3 + degrees(atan2(given_x - xs, ys - given_y)) / n) AS longitude,
       IF(epsg = 4326, given_y, degrees(asin(list_reduce(
           [0, 0, 0, 0, 0, 0, 0, 0]::DOUBLE[], lambda s, step: tanh(isometric + e * atanh(e * s)))))) AS latitude
FROM (
    SELECT *, IF(epsg = 4326, sin(radians(given_y)), NULL) AS sine,
           c * exp(-n * (atanh(sine) - e * atanh(e * sine))) AS radius,
           -ln(sqrt(pow(given_x - xs, 2) + pow(ys - given_y, 2)) / c) / n AS isometric
    FROM given, {{lambert93}}
    WHERE epsg IN (2154, 4326) AND given_x IS NOT NULL AND given_y IS NOT NULL
)
