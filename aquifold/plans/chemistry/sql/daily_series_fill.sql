WITH observations AS (
    SELECT site_code, day AS observed_on, avg(result) AS value
    FROM {{water_measurements}} WHERE parameter_code = '1335' GROUP BY ALL
),
calendar AS (
    SELECT site_code, unnest(generate_series(min(observed_on), max(observed_on), INTERVAL 1 DAY))::DATE AS day
    FROM observations GROUP BY site_code
)
SELECT c.site_code, day, value, observed_on, day = observed_on AS observed
FROM calendar c ASOF JOIN observations o ON c.site_code = o.site_code AND day >= observed_on
