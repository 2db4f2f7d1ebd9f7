WITH names AS (SELECT packagename FROM apps WHERE packagename IS NOT NULL)
SELECT 'apps' AS table_name, unnest(['no_package', 'other_type', 'no_downloads']) AS rule_name,
       count(*) AS total_rows,
       unnest([count(*) FILTER (packagename IS NULL),
               count(*) FILTER (tags_needed IS NULL),
               count(*) FILTER (min_downloads IS NULL OR min_downloads = 0)]) AS bad_rows
FROM catalog
UNION ALL
SELECT 'tlink', unnest(['incomplete', 'unknown_app', 'repeated']), count(*),
       unnest([count(*) FILTER (target_id IS NULL OR node_id IS NULL OR update_date IS NULL OR updated_by IS NULL),
               count(target_id) FILTER (target_id NOT IN (SELECT id FROM apps)),
               count(*) - count(DISTINCT (target_id, node_id, update_date, updated_by))])
FROM tlink
UNION ALL
SELECT 'tracking', unnest(['incomplete', 'unknown_app', 'negative', 'inverted', 'repeated']), count(*),
       unnest([count(*) FILTER (app IS NULL OR day IS NULL),
               count(app) FILTER (app NOT IN (FROM names)),
               count(*) FILTER (impression < 0 OR detail < 0 OR market < 0 OR install < 0 OR samedayuninstall < 0),
               count(*) FILTER (detail > impression OR market > detail OR install > market),
               count(*) - count(DISTINCT (app, day, impression, detail, market, install, samedayuninstall))])
FROM tracking
UNION ALL
SELECT 'editor_tag_queue', 'unknown_app', count(*), count(package_name) FILTER (package_name NOT IN (FROM names))
FROM editor_tag_queue
