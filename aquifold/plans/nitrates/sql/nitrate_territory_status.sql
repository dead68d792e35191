WITH stations AS (
    SELECT code_bss, year(sampled_at)::INT AS year, round(avg(result), 6) AS mean
    FROM (SELECT DISTINCT code_bss, sampled_at, result FROM {{regional_nitrates}})
    GROUP BY ALL
)
SELECT territory_type, territory_code, year, count(DISTINCT code) AS monitored,
       count(DISTINCT code) FILTER (mean IS NOT NULL) AS assessed,
       count(DISTINCT code) FILTER (mean < 50) AS good_status
FROM stations JOIN {{linked_territories}} ON code = code_bss
GROUP BY ALL
