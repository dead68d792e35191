WITH cells AS (
    SELECT site_code, plv_date AS sample_date, sample_code,
           unnest(['3206_pourcentage', '3206_nombre', '7742_nombre', '7742_biovolume', '6278_concentration',
                   '7550_concentration', '7552_concentration', '7551_concentration']) AS series_code,
           unnest([colonies_pct, cyano_cell_ml, toxinogenes_cell_ml, toxinogenes_mm3_l, microcystines,
                   anatoxine_a, cylindrospermopsine, saxitoxine]) AS cell
    FROM {{judged_samples}}
)
SELECT * EXCLUDE (cell),
       CASE WHEN cell LIKE '<%' OR cell IN ('N.D.', 'FALSE') THEN 0 WHEN cell = 'TRUE' THEN 1
            ELSE try_cast(cell AS DOUBLE) END AS result,
       CASE WHEN cell IS NULL THEN '0' WHEN cell = '<100' THEN '9' WHEN cell LIKE '<%' THEN '10'
            WHEN cell = 'N.D.' THEN '2' ELSE '1' END AS remark_code,
       IF(cell IN ('<0,1', '<0,3', '<1', '<100'), try_cast(replace(cell[2:], ',', '.') AS DOUBLE), NULL) AS loq
FROM cells
