SELECT *, coalesce(plv_code, site_code || strftime(plv_date, '%y%m%d')) AS sample_code,
       [try_cast(cell AS DOUBLE) FOR cell IN [microcystines, anatoxine_a, cylindrospermopsine, saxitoxine]] AS toxins,
       toxins[1] > 0 OR toxins[2] > 0 OR toxins[3] > 0 OR toxins[4] > 0 AS detected,
       try_cast(toxinogenes_mm3_l AS DOUBLE) > 1 AS alert1,
       toxins[1] > 0.3 OR toxins[2] > 0 OR toxins[3] > 42 OR toxins[4] > 30 AS alert2
FROM bathing_samples
