WITH boxes AS (
    SELECT *, count(*) OVER box AS results, quantile_cont(result, 0.25) OVER box AS q1,
           quantile_cont(result, 0.5) OVER box AS median, quantile_cont(result, 0.75) OVER box AS q3
    FROM {{bio_results_classified}}
    WINDOW box AS (PARTITION BY index_code, quality_class)
),
fenced AS (
    SELECT *, result BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside FROM boxes
)
SELECT index_code, quality_class, results, q1, median, q3, min(result) FILTER (inside) AS whisker_low,
       max(result) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
