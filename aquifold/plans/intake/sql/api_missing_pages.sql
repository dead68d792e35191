WITH wanted AS (
    SELECT request_id, endpoint, unnest(generate_series(1, expected_pages))::INT AS page FROM {{api_page_audit}}
    UNION SELECT request_id, endpoint, page FROM api_pages
)
SELECT request_id, endpoint, page, count(status) AS attempts
FROM wanted LEFT JOIN {{judged_pages}} USING (request_id, endpoint, page)
GROUP BY ALL
HAVING count(good) = 0
