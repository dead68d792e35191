SELECT feature_id, year(withdrawal_date)::INT AS year, usage_code, couche AS layer, code AS territory_code,
       libelle AS territory_label, count(DISTINCT works_code) AS works, count(*) AS withdrawals,
       count(*) - count(volume) AS missing_volumes, sum(volume) AS volume
FROM {{regional_works}}
JOIN {{dated_withdrawals}} USING (works_code)
LEFT JOIN (FROM {{points_in_shapes}} WHERE epsg = 4326) ON given_x = longitude AND given_y = latitude
GROUP BY ALL
