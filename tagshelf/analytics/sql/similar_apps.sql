SELECT package_a AS package_name, package_b AS similar_package,
       row_number() OVER (PARTITION BY package_a
                          ORDER BY shared_nodes / union_size DESC, shared_nodes DESC, package_b)::INT AS rank_no,
       shared_nodes, shared_nodes / union_size AS jaccard
FROM set_overlaps
WHERE shared_nodes * 2 >= union_size
QUALIFY rank_no <= 5
