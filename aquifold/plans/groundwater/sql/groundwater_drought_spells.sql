WITH measured AS (
    SELECT code_bss, date_mesure AS day, avg(niveau_nappe_eau) AS level
    FROM level_readings WHERE isfinite(niveau_nappe_eau) GROUP BY ALL
),
thresholds AS (
    SELECT code_bss, month(day) AS month, list(level ORDER BY level)[(count(*) + 4) // 5] AS threshold
    FROM measured GROUP BY ALL
),
calendar AS (
    SELECT code_bss, max(day) AS final_day, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM measured GROUP BY code_bss
),
judged AS (
    SELECT c.*, c.day = m.day AS is_measured, threshold - level AS shortfall,
           (threshold - level > 0.000001) IS TRUE AS is_low
    FROM calendar c
    ASOF JOIN measured m ON c.code_bss = m.code_bss AND c.day >= m.day
    LEFT JOIN thresholds t ON t.code_bss = c.code_bss AND t.month = month(c.day)
)
SELECT code_bss, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       count_if(is_measured)::INT AS measured_days, max(shortfall) AS peak_shortfall, sum(shortfall) AS deficit,
       max(day) = max(final_day) AS ongoing
FROM (SELECT *, sum((NOT is_low)::INT) OVER (PARTITION BY code_bss ORDER BY day) AS spell FROM judged)
WHERE is_low GROUP BY code_bss, spell HAVING bool_or(is_measured)
