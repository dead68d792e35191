SELECT site_code, libelle AS site_label, max(plv_date) AS last_date,
       first(level ORDER BY plv_date DESC, level DESC) AS alert_level,
       max(plv_date) FILTER (level > 0) AS last_alert_date
FROM (SELECT *, CASE WHEN alert2 THEN 2 WHEN alert1 THEN 1 ELSE 0 END AS level FROM {{judged_samples}})
LEFT JOIN monitoring_sites ON code = site_code
WHERE site_code IS NOT NULL AND plv_date IS NOT NULL
GROUP BY ALL
