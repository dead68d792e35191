SELECT territory_type, territory_code, parameter_code, count(*) AS sites,
       count(*) FILTER (verdict = '+') AS rising, count(*) FILTER (verdict = '-') AS falling,
       count(*) FILTER (verdict = 'NS') AS not_significant,
       count(*) FILTER (verdict = 'Pas assez de données') AS too_short
FROM {{quality_trends}}
JOIN (SELECT DISTINCT code, territory_type, territory_code FROM {{linked_territories}}) ON code = site_code
GROUP BY ALL
