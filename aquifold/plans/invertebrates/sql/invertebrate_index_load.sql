WITH RECURSIVE offered AS (
    SELECT delivery_year, site_code, libelle AS site_label, sample_date, series, result
    FROM {{index_records}} JOIN monitoring_sites ON code = site_code WHERE libelle IS NOT NULL
),
runs AS (
    SELECT delivery_year, row_number() OVER (ORDER BY delivery_year) AS run,
           make_date(delivery_year - 1, 12, 31) AS empty_mark,
           max(sample_date) FILTER (year(sample_date) <= delivery_year) AS latest
    FROM offered GROUP BY delivery_year
),
marks(run, stored) AS (
    SELECT 1::BIGINT, NULL::DATE
    UNION ALL SELECT run + 1, IF(latest > coalesce(stored, empty_mark), latest, stored) FROM marks JOIN runs USING (run)
)
SELECT offered.*
FROM offered JOIN runs USING (delivery_year) JOIN marks USING (run)
WHERE sample_date > coalesce(stored, empty_mark) AND year(sample_date) <= delivery_year
