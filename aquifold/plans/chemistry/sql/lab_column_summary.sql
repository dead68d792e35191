SELECT column_name, count(*) - count(v) AS null_count, count(v) AS value_count, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean_value,
       quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (
    SELECT unnest(['resultat', 'lq_analyse', 'rq_analyse', 'date_prelevement']) AS column_name,
           unnest([resultat, lq_analyse, rq_analyse, date_prelevement - DATE '1970-01-01']) AS v
    FROM lab_analyses
)
GROUP BY column_name
