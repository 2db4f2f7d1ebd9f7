SELECT package_a, package_b, shared_nodes / union_size AS jaccard
FROM set_overlaps
WHERE package_a < package_b AND size_a >= 12 AND size_b >= 12 AND shared_nodes * 5 >= union_size * 3
