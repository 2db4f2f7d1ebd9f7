SELECT tagger, count(*) AS packages, sum(len(offered))::BIGINT AS proposed,
       sum(len(list_intersect(offered, chosen)))::BIGINT AS confirmed, sum(len(chosen))::BIGINT AS human_nodes,
       confirmed / proposed AS precision_rate, confirmed / human_nodes AS recall_rate
FROM (SELECT updated_by AS tagger, packagename AS package_name, list(DISTINCT node_id) AS offered
      FROM dated_links JOIN apps ON id = target_id WHERE automatic AND node_id IS NOT NULL GROUP BY ALL)
JOIN (SELECT package_name, list(node_id) AS chosen FROM tag_sets GROUP BY ALL) USING (package_name)
GROUP BY tagger
