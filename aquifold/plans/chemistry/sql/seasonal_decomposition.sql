WITH trended AS (
    SELECT site_code, day, value, IF(count(*) OVER one_year = 365, avg(value) OVER one_year, NULL) AS trend,
           mod(day - min(day) OVER site, 365) AS position
    FROM {{daily_series_fill}}
    WINDOW site AS (PARTITION BY site_code),
           one_year AS (PARTITION BY site_code ORDER BY day ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
    QUALIFY count(*) OVER site >= 730
),
effects AS (
    SELECT site_code, position, avg(value - trend) - avg(avg(value - trend)) OVER (PARTITION BY site_code) AS seasonal
    FROM trended GROUP BY site_code, position
)
SELECT site_code, day, value, trend, seasonal, value - trend - seasonal AS remainder
FROM trended JOIN effects USING (site_code, position)
