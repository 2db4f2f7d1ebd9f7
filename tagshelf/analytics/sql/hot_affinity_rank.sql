WITH RECURSIVE starts AS MATERIALIZED (
    SELECT *, if(is_source, 1 / count(*) FILTER (is_source) OVER (), 0) AS start_value
    FROM (SELECT *, package_name IN (SELECT package_name FROM enriched_tags WHERE hot = 1) AS is_source FROM set_sizes)
),
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY node_id) AS holders FROM tag_sets JOIN starts USING (package_name)
),
scores AS (
    SELECT 0 AS step, package_name, is_source, start_value AS score FROM starts
    UNION ALL
    SELECT step + 1, package_name, is_source, 0.15 * start_value + 0.85 * sum(received / holders)
    FROM (SELECT step, node_id, sum(score / set_size) AS received
          FROM scores JOIN edges USING (package_name) WHERE step < 10 GROUP BY ALL)
    JOIN edges USING (node_id)
    GROUP BY step, package_name, is_source, start_value
)
SELECT package_name, is_source, score FROM scores WHERE step = 10
