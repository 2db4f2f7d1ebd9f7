WITH checks AS (
    SELECT export_id, record_no, max(cell_value) FILTER (column_name = 'package_name') AS package_name,
           coalesce(lower(trim(max(cell_value) FILTER (column_name = 'verdict'), ' ')), '') AS verdict
    FROM export_cells WHERE worklist = 'qa' GROUP BY ALL
)
SELECT tagged_by, count(DISTINCT package_name) AS packages,
       count(DISTINCT package_name) FILTER (verdict IS NOT NULL) AS checked_packages,
       count(*) FILTER (verdict = 'pass') AS passes, count(*) FILTER (verdict = 'fail') AS fails,
       count(*) FILTER (verdict NOT IN ('pass', 'fail')) AS undecided,
       passes / nullif(passes + fails, 0) AS pass_rate
FROM tags LEFT JOIN checks USING (package_name)
GROUP BY tagged_by
