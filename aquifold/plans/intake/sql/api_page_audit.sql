WITH requests AS (
    SELECT request_id, endpoint, count(*) AS attempts, count(*) - count(good) AS failed_attempts,
           max(try_cast(good ->> 'count' AS BIGINT)) AS announced,
           IF(max(page_size) > 0, ceil(announced / max(page_size))::BIGINT, NULL) AS expected_pages
    FROM {{judged_pages}}
    GROUP BY request_id, endpoint
),
received AS (
    SELECT request_id, endpoint, page, max(json_array_length(good, '$.data')) AS page_records
    FROM {{judged_pages}} WHERE good IS NOT NULL GROUP BY ALL
),
counted AS (
    SELECT request_id, endpoint, attempts, failed_attempts, announced, expected_pages,
           expected_pages - count(*) FILTER (page BETWEEN 1 AND expected_pages) AS missing_pages,
           coalesce(sum(page_records), 0)::BIGINT AS records
    FROM requests LEFT JOIN received USING (request_id, endpoint)
    GROUP BY request_id, endpoint, attempts, failed_attempts, announced, expected_pages
)
SELECT *, coalesce(missing_pages = 0 AND records = announced, false) AS complete FROM counted
