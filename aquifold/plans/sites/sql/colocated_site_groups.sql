WITH RECURSIVE links AS (
    SELECT a.site_id, b.site_id AS other
    FROM monitoring_sites a JOIN monitoring_sites b
      ON a.typesite = b.typesite AND pow(a.coord_x - b.coord_x, 2) + pow(a.coord_y - b.coord_y, 2) <= 2500
),
reached AS (
    SELECT site_id, other FROM links
    UNION SELECT reached.site_id, links.other FROM reached JOIN links ON links.site_id = reached.other
)
SELECT site_id, code, min(other) AS group_id, count(*) AS group_size
FROM reached JOIN monitoring_sites USING (site_id)
GROUP BY ALL
