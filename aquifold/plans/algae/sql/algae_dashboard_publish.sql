WITH seasonal AS (
    SELECT *, unnest(['cumulée', 'maximale', 'moyenne']) AS kind, unnest([total_ha, max_ha, mean_ha]) AS result
    FROM (
        SELECT *, year::VARCHAR AS period, 'annuelle' AS span FROM {{algae_annual_load}}
        UNION ALL BY NAME SELECT *, 'interannuelle' AS span FROM {{algae_interannual_means}}
    )
),
series AS (
    SELECT site_name, site_id, printf('%d_%02d', year, month) AS period, 'Surface' AS series, area_ha AS result
    FROM {{algae_monthly_load}}
    UNION
    SELECT site_name, site_id, period, printf('Surface %s %s (%s - %d_inv)', kind, span, season, surveys), result
    FROM seasonal WHERE result IS NOT NULL
)
SELECT coalesce(site_name, libelle) AS site_name, site_id, code AS site_code, nature AS site_type,
       site_plav AS in_plan, longitude_wgs84 AS longitude, latitude_wgs84 AS latitude, period, series, result,
       territory_type, territory_code, territory_label
FROM series
FULL JOIN (FROM monitoring_sites WHERE typesite = 3) USING (site_id)
LEFT JOIN {{linked_territories}} USING (code)
