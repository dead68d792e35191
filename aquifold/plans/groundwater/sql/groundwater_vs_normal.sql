WITH recent AS (
    SELECT code_bss, month(date_mesure)::INT AS month, min(measured_at) AS first_recent_at, avg(level) AS recent_mean
    FROM {{timed_readings}}
    WHERE measured_at >= (SELECT max(measured_at) - INTERVAL 12 MONTH FROM {{timed_readings}})
    GROUP BY ALL
),
normals AS (
    SELECT code_bss, month(date_mesure)::INT AS month,
           min(level) AS normal_min, max(level) AS normal_max, avg(level) AS normal_mean
    FROM {{timed_readings}}
    GROUP BY ALL
)
SELECT recent.*, normal_min, normal_max, normal_mean, libelle AS site_label, commune, altitude, masse_eau AS water_body
FROM recent JOIN normals USING (code_bss, month) JOIN monitoring_sites ON code = code_bss
