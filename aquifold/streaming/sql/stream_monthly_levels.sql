SELECT code_bss, year(date_mesure)::INT AS year, month(date_mesure)::INT AS month,
       count(*) AS readings, count(level) AS levels,
       min(level) AS min_level, max(level) AS max_level, avg(level) AS mean_level, max(received_at) AS last_received_at
FROM {{timed_readings}}
GROUP BY ALL
