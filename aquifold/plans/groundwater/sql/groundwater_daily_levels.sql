WITH measured AS (
    SELECT code_bss, date_mesure AS day, avg(niveau_nappe_eau) AS level
    FROM level_readings WHERE niveau_nappe_eau IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT code_bss, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM measured GROUP BY code_bss
)
SELECT d.code_bss, d.day, level, IF(m.day = d.day, level, NULL) AS measured_level
FROM days d ASOF JOIN measured m ON m.code_bss = d.code_bss AND m.day <= d.day
