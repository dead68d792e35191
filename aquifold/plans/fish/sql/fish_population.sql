WITH heads AS (
    SELECT ope_id, species_code, year, station_code,
           IF(count(head_count) = count(*), sum(head_count), NULL)::BIGINT AS head_count
    FROM {{fish_catches_in_scope}} WHERE species_code IS NOT NULL GROUP BY ALL
),
expected AS (
    SELECT code AS species_code, entry.typologie, min(entry.classe) AS class
    FROM (SELECT code, unnest(abondances) AS entry FROM code_lists WHERE liste = 'espece') GROUP BY ALL
)
SELECT heads.*,
       CASE WHEN head_count >= espece.inf5 THEN '5' WHEN head_count >= espece.inf4 THEN '4'
            WHEN head_count >= espece.inf3 THEN '3' WHEN head_count >= espece.inf2 THEN '2'
            WHEN head_count >= espece.inf1 THEN '1' WHEN head_count > 0 AND head_count < espece.inf1 THEN ''
       END AS abundance_class,
       IF(class = '0,5', 'P', class) AS expected_class
FROM heads
LEFT JOIN code_lists c ON liste = 'espece' AND c.code = species_code
LEFT JOIN monitoring_sites s ON s.code = station_code
LEFT JOIN expected USING (species_code, typologie)
