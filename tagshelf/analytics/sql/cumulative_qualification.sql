WITH progress AS (
    SELECT w.packagename, w.link_day AS cumulative_day, count(DISTINCT node_id) AS nodes_by_then
    FROM day_work w JOIN package_links l ON l.packagename = w.packagename AND l.link_day BETWEEN 5285 AND w.link_day
    GROUP BY ALL
)
SELECT packagename AS package_name, cumulative_day, nodes_by_then, server_day
FROM progress JOIN taggable_apps USING (packagename) LEFT JOIN tags t ON t.package_name = packagename
WHERE nodes_by_then >= tags_needed
QUALIFY row_number() OVER (PARTITION BY packagename ORDER BY cumulative_day, id) = 1
