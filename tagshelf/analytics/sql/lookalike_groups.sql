WITH RECURSIVE linked AS MATERIALIZED (
    SELECT package_a, package_b FROM set_overlaps
    WHERE size_a >= 12 AND size_b >= 12 AND shared_nodes * 5 >= union_size * 4
),
reachable AS (
    SELECT package_a AS package_name, package_a AS other FROM linked
    UNION
    SELECT package_name, package_b FROM reachable JOIN linked ON package_a = other
)
SELECT package_name, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE package_a = package_name) AS direct_links
FROM reachable
GROUP BY package_name
