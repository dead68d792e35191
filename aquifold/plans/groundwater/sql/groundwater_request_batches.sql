SELECT batch_no, count(*)::INT AS code_count, string_agg(code, ',' ORDER BY code) AS codes
FROM (SELECT code, (row_number() OVER (ORDER BY code) + 49) // 50 AS batch_no FROM monitoring_sites WHERE typesite = 4)
GROUP BY ALL
