SELECT endpoint, unnest(json_extract(good, '$.data[*]')) AS r FROM {{judged_pages}}
