WITH RECURSIVE bundles AS (
    SELECT []::BIGINT[] AS items, list(package_name) AS holders FROM set_sizes
    UNION ALL
    SELECT list_append(items, node_id), list(package_name)
    FROM (SELECT items, unnest(holders) AS package_name FROM bundles) JOIN tag_sets USING (package_name)
    WHERE items = [] OR node_id > items[-1]
    GROUP BY items, node_id
    HAVING count(*) >= 12 AND count(*) * 500 >= (SELECT count(*) FROM set_sizes)
)
SELECT array_to_string(items, ',') AS nodes, len(items)::INT AS node_count, len(holders) AS packages,
       len(holders) / (SELECT count(*) FROM set_sizes) AS support
FROM bundles
WHERE len(items) > 1
