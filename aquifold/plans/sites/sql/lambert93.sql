-- The published constants of the Lambert-93 projection.
SELECT 0.0818191910428158::DOUBLE AS e, 0.7256077650532670::DOUBLE AS n,
       11754255.426096::DOUBLE AS c, 700000::DOUBLE AS xs, 12655612.049876::DOUBLE AS ys
