-- Every attempt, with its body as JSON if the page is good.
SELECT *, IF(status IN (200, 206) AND json_type(try_cast(body AS JSON), '$.data') = 'ARRAY',
             try_cast(body AS JSON), NULL) AS good
FROM api_pages
