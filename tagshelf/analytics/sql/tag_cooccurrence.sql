WITH held AS (SELECT *, count(*) OVER (PARTITION BY node_id) AS packages FROM tag_sets)
SELECT a.node_id AS node_a, b.node_id AS node_b, count(*) AS packages_both,
       a.packages AS packages_a, b.packages AS packages_b,
       count(*) * (SELECT count(*) FROM set_sizes) / (a.packages * b.packages) AS lift
FROM held a JOIN held b ON a.package_name = b.package_name AND a.node_id < b.node_id
GROUP BY node_a, node_b, packages_a, packages_b
HAVING count(*) >= 3
