WITH gaps AS (
    SELECT code_bss, date_mesure,
           date_mesure - lag(date_mesure) OVER (PARTITION BY code_bss ORDER BY date_mesure) AS gap
    FROM level_readings WHERE niveau_nappe_eau IS NOT NULL
),
spells AS (SELECT *, count(*) FILTER (gap > 31) OVER (PARTITION BY code_bss ORDER BY date_mesure) AS spell FROM gaps)
SELECT code_bss, min(date_mesure) AS first_date, max(date_mesure) AS last_date, count(*) AS readings
FROM spells
GROUP BY code_bss, spell
