SELECT site_name, site_id, year, month, strftime(last_day(make_date(year, month, 1)), '%Y%m%d')::INT AS date_id,
       area_ha, 53::BIGINT AS series_id, 782::BIGINT AS unit_id
FROM {{algae_months}} LEFT JOIN (FROM monitoring_sites WHERE typesite = 3) ON libelle = site_name
