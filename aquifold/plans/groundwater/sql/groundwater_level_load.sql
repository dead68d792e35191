WITH first_run AS (SELECT *, 1 AS run FROM {{timed_readings}} WHERE received_at < DATE '2021-12-01'),
second_run AS (
    SELECT *, 2 AS run FROM {{timed_readings}}
    WHERE coalesce(measured_at > (SELECT max(measured_at) FROM first_run), true)
),
stations AS (SELECT * FROM {{level_stations}} QUALIFY row_number() OVER (PARTITION BY code_bss ORDER BY x, y) = 1)
SELECT code_bss, measured_at, level, depth, qualification, 1 AS qualification_code,
       strftime(date_mesure, '%m') AS month, year(date_mesure)::INT AS year, x AS longitude, y AS latitude, run
FROM (FROM first_run UNION ALL FROM second_run) LEFT JOIN stations USING (code_bss)
