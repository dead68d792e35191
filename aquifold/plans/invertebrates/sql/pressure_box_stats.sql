WITH dated AS (SELECT *, year(sample_date)::INT AS year FROM {{pressure_probabilities}} WHERE sample_date IS NOT NULL),
boxes AS (
    SELECT pressure_code, year, count(*) AS results, quantile_cont(result, 0.25) AS q1,
           quantile_cont(result, 0.5) AS median, quantile_cont(result, 0.75) AS q3
    FROM dated GROUP BY ALL
),
fenced AS (
    SELECT *, result BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside
    FROM boxes JOIN dated USING (pressure_code, year)
)
SELECT pressure_code, year, results, q1, median, q3, min(result) FILTER (inside) AS whisker_low,
       max(result) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
