WITH exported AS (
    SELECT cell_value FROM export_cells
    WHERE worklist = 'queue' AND column_name = 'package_name' AND cell_value IS NOT NULL
)
SELECT * EXCLUDE (app_id) REPLACE (
    (pie = 1 OR package_name IN (FROM exported))::INT AS pie,
    ((SELECT count(*) FROM refreshed_stamps s
      WHERE s.package_name = t.package_name AND t.server_day - first_day BETWEEN 0 AND 14) >= 2)::INT AS hot
)
FROM enriched_tags t
