WITH catalog AS (
    SELECT *,
           TRY_CAST('0' || regexp_extract(replace(split_part(downloadcounttext, '-', 1), ',', ''),
                                          '^[ \t\n\v\f\r]*([0-9]*)', 1)
                        || left(downloadcounttext, 0) AS BIGINT) AS min_downloads,
           upper(category) AS play_category,
           TRY_CAST(round(internalrating, 1) AS DECIMAL(3, 1)) AS internal_rating,
           TRY_CAST(round(rating * 2, 1) AS DECIMAL(3, 1)) AS play_rating,
           CASE apptype WHEN 'APPLICATION' THEN 3 WHEN 'GAME' THEN 12 END AS tags_needed
    FROM apps
),
named_apps AS (
    SELECT packagename AS package_name, apptype AS app_type, *
    FROM catalog
    WHERE packagename IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY packagename ORDER BY id) = 1
),
listed_apps AS (
    SELECT * FROM named_apps WHERE status <> 2
),
delisted_names AS (
    SELECT DISTINCT packagename AS package_name FROM apps WHERE status = 2 AND packagename IS NOT NULL
),
queued_names AS (
    SELECT DISTINCT package_name FROM editor_tag_queue WHERE package_name IS NOT NULL
),
first_releases AS (
    SELECT package_name, min(publication_date) AS publication_date FROM publications GROUP BY ALL
),
reporting_days AS (
    SELECT range::INT AS server_day, DATE '2000-01-01' + range::INT AS date FROM range(5285, 5375)
),
dated_links AS (
    SELECT *, (update_date::DATE - DATE '2000-01-01')::INT AS link_day, updated_by ILIKE 'algo_%' AS automatic
    FROM tlink
),
human_links AS (
    SELECT * FROM dated_links WHERE NOT automatic
),
weekly_tracking AS (
    SELECT *, date_trunc('week', DATE '2000-01-01' + day)::DATE AS week_start FROM tracking WHERE day IS NOT NULL
),
tag_sets AS (
    SELECT DISTINCT packagename AS package_name, node_id
    FROM human_links JOIN apps ON id = target_id
    WHERE packagename IS NOT NULL AND node_id IS NOT NULL
),
set_sizes AS (
    SELECT package_name, count(*) AS set_size FROM tag_sets GROUP BY ALL
),
set_overlaps AS (
    SELECT package_a, package_b, shared_nodes, a.set_size AS size_a, b.set_size AS size_b,
           a.set_size + b.set_size - shared_nodes AS union_size
    FROM (SELECT a.package_name AS package_a, b.package_name AS package_b, count(*) AS shared_nodes
          FROM tag_sets a JOIN tag_sets b ON a.node_id = b.node_id AND a.package_name <> b.package_name
          GROUP BY ALL HAVING count(*) >= 3)
    JOIN set_sizes a ON a.package_name = package_a
    JOIN set_sizes b ON b.package_name = package_b
),
package_links AS (
    SELECT packagename, l.* FROM human_links l JOIN apps ON id = target_id WHERE packagename IS NOT NULL
),
day_work AS (
    SELECT packagename, link_day, count(DISTINCT node_id) AS number_of_tags, min(updated_by) AS tagged_by
    FROM package_links
    WHERE link_day BETWEEN 5285 AND 5374
    GROUP BY ALL
),
taggable_apps AS (
    SELECT * FROM catalog WHERE packagename IS NOT NULL AND internal_rating > 0 AND tags_needed IS NOT NULL
),
tags AS (
    SELECT link_day AS server_day, DATE '2000-01-01' + link_day AS date,
           dayname(DATE '2000-01-01' + link_day) AS weekday, 1 AS in_playstore, apptype AS app_type,
           packagename AS package_name, play_category, internal_rating, play_rating, size, price,
           min_downloads, number_of_tags, tagged_by, id AS app_id
    FROM day_work JOIN taggable_apps USING (packagename)
    WHERE number_of_tags >= tags_needed
    QUALIFY row_number() OVER (PARTITION BY packagename ORDER BY link_day, id) = 1
),
measured_tags AS (
    SELECT t.*,
           coalesce(sum(impression), 0)::BIGINT AS impression_7d,
           coalesce(sum(detail), 0)::BIGINT AS detail_7d,
           coalesce(sum(market), 0)::BIGINT AS market_7d,
           coalesce(sum(install), 0)::BIGINT AS install_7d,
           coalesce(sum(samedayuninstall), 0)::BIGINT AS uninstall_7d
    FROM tags t
    LEFT JOIN (SELECT package_name, k.* FROM tags JOIN tracking k ON app = package_name
               WHERE day - server_day BETWEEN 1 AND 7 AND server_day <= 5366) USING (package_name)
    GROUP BY ALL
),
tiers AS (
    SELECT unnest([500, 1000, 5000, 10000, 50000, 100000, 500000, 1000000, 5000000, 10000000])::BIGINT AS tier
),
todays_snapshot AS (
    SELECT 5374 AS server_day, package_name, min_downloads AS downloads FROM listed_apps
),
stamps AS (
    SELECT package_name, tier, min(server_day) AS first_day
    FROM download_counts JOIN tiers ON downloads = tier
    WHERE package_name IS NOT NULL
    GROUP BY ALL
),
refreshed_stamps AS (
    SELECT * FROM stamps
    UNION ALL
    SELECT package_name, tier, server_day
    FROM todays_snapshot JOIN tiers ON downloads = tier ANTI JOIN stamps USING (package_name, tier)
),
tracked_names AS (
    SELECT DISTINCT package_name FROM download_counts WHERE package_name IS NOT NULL
),
registered_trends AS (
    SELECT package_name,
           coalesce(min(first_day) FILTER (tier = 500), 0) AS day_500,
           coalesce(min(first_day) FILTER (tier = 1000), 0) AS day_1000,
           coalesce(min(first_day) FILTER (tier = 5000), 0) AS day_5000,
           coalesce(min(first_day) FILTER (tier = 10000), 0) AS day_10000,
           coalesce(min(first_day) FILTER (tier = 50000), 0) AS day_50000,
           coalesce(min(first_day) FILTER (tier = 100000), 0) AS day_100000,
           coalesce(min(first_day) FILTER (tier = 500000), 0) AS day_500000,
           coalesce(min(first_day) FILTER (tier = 1000000), 0) AS day_1000000,
           coalesce(min(first_day) FILTER (tier = 5000000), 0) AS day_5000000,
           coalesce(min(first_day) FILTER (tier = 10000000), 0) AS day_10000000
    FROM (SELECT package_name FROM tracked_names UNION SELECT package_name FROM todays_snapshot)
    LEFT JOIN stamps USING (package_name)
    GROUP BY ALL
),
enriched_tags AS (
    SELECT t.* REPLACE ((package_name NOT IN (FROM delisted_names))::INT AS in_playstore),
           (package_name IN (FROM queued_names))::INT AS pie,
           ((SELECT count(*) FROM stamps s
             WHERE s.package_name = t.package_name AND t.server_day - first_day BETWEEN 0 AND 14) >= 2)::INT AS hot,
           publication_date
    FROM measured_tags t LEFT JOIN first_releases USING (package_name)
),
segment_members AS (
    SELECT 'Total' AS tag_segment, * FROM enriched_tags
    UNION ALL SELECT 'Editor', * FROM enriched_tags WHERE pie = 0
    UNION ALL SELECT 'PIE', * FROM enriched_tags WHERE pie = 1
    UNION ALL SELECT 'New', * FROM enriched_tags WHERE date - publication_date BETWEEN 0 AND 14
    UNION ALL SELECT 'Hidden', * FROM enriched_tags WHERE date - publication_date > 14 AND min_downloads < 1000
    UNION ALL SELECT 'Hot', * FROM enriched_tags WHERE hot = 1
),
segment_days AS (
    SELECT server_day, grid.date, tag_segment,
           sum(play_rating)::DOUBLE / count(play_rating) AS avg_rating,
           count(package_name) AS tag_count,
           sum(impression_7d)::BIGINT AS impression_7d,
           sum(install_7d)::BIGINT AS install_7d
    FROM (SELECT *, unnest(['Total', 'Editor', 'PIE', 'New', 'Hidden', 'Hot']) AS tag_segment
          FROM reporting_days) grid
    LEFT JOIN segment_members USING (server_day, tag_segment)
    GROUP BY ALL
),
-- A comma or line feed separates cells if an even number of quotes precede it.
export_characters AS (
    SELECT *, symbol IN (',', chr(10))
              AND count(*) FILTER (symbol = '"') OVER (PARTITION BY export_id ORDER BY place) % 2 = 0 AS separates
    FROM (SELECT export_id, worklist, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS place
          FROM (SELECT *, string_split(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '') AS symbols
                FROM sheet_exports))
),
export_lines AS (
    SELECT export_id, worklist, line_no, list(cell ORDER BY cell_no) AS cells
    FROM (SELECT export_id, worklist, line_no, cell_no,
                 regexp_replace(string_agg(symbol, '' ORDER BY place), '(,|\r?\n)\z', '') AS cell
          FROM (SELECT *,
                       count(*) FILTER (separates AND symbol = chr(10)) OVER earlier AS line_no,
                       count(*) FILTER (separates) OVER earlier AS cell_no
                FROM export_characters
                WINDOW earlier AS (PARTITION BY export_id ORDER BY place
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
          GROUP BY ALL)
    GROUP BY ALL
),
export_records AS (
    SELECT export_id, worklist, (row_number() OVER (PARTITION BY export_id ORDER BY line_no) - 1)::INT AS record_no,
           [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN cells] AS cells
    FROM export_lines
    WHERE export_lines.cells <> ['']
),
export_cells AS (
    SELECT r.export_id, r.worklist, r.record_no, generate_subscripts(r.cells, 1)::INT AS cell_no,
           coalesce(unnest(header.cells), '') AS column_name, unnest(r.cells) AS cell_value
    FROM export_records r JOIN export_records header ON header.export_id = r.export_id AND header.record_no = 0
    WHERE r.record_no > 0 AND len(r.cells) = len(header.cells)
      AND (r.worklist IS DISTINCT FROM 'queue' OR list_contains(header.cells, 'package_name'))
)
