WITH choices AS (
    SELECT target_id, updated_by AS editor, list(DISTINCT node_id) AS nodes
    FROM human_links WHERE node_id IS NOT NULL GROUP BY ALL
)
SELECT a.editor AS editor_a, b.editor AS editor_b, count(*) AS common_apps,
       sum(len(list_intersect(a.nodes, b.nodes)))::BIGINT AS shared_nodes,
       avg(len(list_intersect(a.nodes, b.nodes)) / len(list_distinct(a.nodes || b.nodes))) AS mean_jaccard
FROM choices a JOIN choices b ON a.target_id = b.target_id AND a.editor < b.editor
GROUP BY ALL
