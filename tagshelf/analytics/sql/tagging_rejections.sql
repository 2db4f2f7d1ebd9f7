WITH best_days AS (
    SELECT target_id, link_day AS best_day, number_of_tags AS best_day_tags
    FROM (SELECT target_id, link_day, count(DISTINCT node_id) AS number_of_tags
          FROM human_links WHERE link_day BETWEEN 5285 AND 5374 GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY number_of_tags DESC, link_day) = 1
),
all_days AS (
    SELECT target_id, count(DISTINCT node_id) AS total_nodes
    FROM human_links WHERE link_day BETWEEN 5285 AND 5374 GROUP BY ALL
)
SELECT id AS app_id, packagename AS package_name,
       CASE WHEN packagename IS NULL THEN 'no_package'
            WHEN tags_needed IS NULL THEN 'other_type'
            WHEN (internal_rating > 0) IS NOT TRUE THEN 'unrated'
            WHEN best_day_tags < tags_needed THEN 'too_few_tags' END AS reason,
       best_day, best_day_tags, total_nodes,
       if(reason = 'too_few_tags', tags_needed - best_day_tags, NULL) AS tags_short
FROM best_days JOIN all_days USING (target_id) JOIN catalog ON id = target_id
WHERE reason IS NOT NULL AND NOT EXISTS (FROM tags t WHERE t.package_name = packagename)
