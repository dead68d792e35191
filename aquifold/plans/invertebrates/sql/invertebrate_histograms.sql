WITH scaled AS (
    SELECT series, year(sample_date)::INT AS year, result,
           min(result) OVER (PARTITION BY series) AS lo, max(result) OVER (PARTITION BY series) AS hi
    FROM {{index_records}} WHERE series IS NOT NULL AND sample_date IS NOT NULL AND result IS NOT NULL
),
binned AS (SELECT *, IF(hi = lo, 0, least(29, floor((result - lo) / (hi - lo) * 30)))::INT AS bin FROM scaled)
SELECT series, year, bin, lo + bin * (hi - lo) / 30 AS bin_start, lo + (bin + 1) * (hi - lo) / 30 AS bin_end,
       count(*) AS results
FROM binned
GROUP BY ALL
