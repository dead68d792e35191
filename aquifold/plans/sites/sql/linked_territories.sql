-- The distinct territories that the register links to each site.
SELECT DISTINCT code, t.typeega AS territory_type, t.cdega AS territory_code, t.lbega AS territory_label
FROM (SELECT code, unnest(territoires) AS t FROM monitoring_sites)
WHERE t IS NOT NULL
