-- The normal tail is integrated by Simpson's rule, in 2000 steps of 0.004.
WITH ties AS (
    SELECT site_code, parameter_code, sum(t)::INT AS n, sum(t * (t - 1) / 2) AS tied,
           sum(t * (t - 1) * (2 * t + 5)) AS tie_term
    FROM (SELECT site_code, parameter_code, q90, count(*) AS t FROM {{quality_annual_q90}} GROUP BY ALL)
    GROUP BY ALL
),
scores AS (
    SELECT site_code, parameter_code, sum(sign(b.q90 - a.q90)) AS s
    FROM {{quality_annual_q90}} a JOIN {{quality_annual_q90}} b USING (site_code, parameter_code)
    WHERE a.year < b.year
    GROUP BY ALL
),
tested AS (
    SELECT site_code, parameter_code, n * (n - 1) / 2 AS pairs, s / sqrt(pairs * (pairs - tied)) AS tau_b,
           greatest(abs(s) - 1, 0) / sqrt((n * (n - 1) * (2 * n + 5) - tie_term) / 18) AS z
    FROM ties JOIN scores USING (site_code, parameter_code)
    WHERE n >= 5 AND tied < n * (n - 1) / 2
),
tails AS (
    SELECT *, sqrt(2 / pi()) * 0.004 / 3 * list_sum(
        [IF(k IN (0, 2000), 1, 2 + 2 * (k & 1)) * exp(-pow(z + k * 0.004::DOUBLE, 2) / 2) FOR k IN range(2001)]) AS p
    FROM tested
)
SELECT site_code, parameter_code, n AS years, IF(n < 5, 0, tau_b) AS tau, p AS p_value,
       CASE WHEN n < 5 THEN 'Pas assez de données' WHEN p <= 0.05 THEN IF(tau_b > 0, '+', '-') ELSE 'NS' END AS verdict
FROM ties LEFT JOIN tails USING (site_code, parameter_code)
