WITH snapshot_days AS (
    SELECT server_day, row_number() OVER (ORDER BY server_day) AS place,
           lead(server_day) OVER (ORDER BY server_day) AS next_day
    FROM (SELECT DISTINCT server_day FROM download_counts)
)
SELECT package_name, min(server_day) AS first_day, max(server_day) AS last_day,
       last(next_day ORDER BY server_day) AS ended_day, downloads, count(*)::INT AS snapshots
FROM (SELECT *, place - row_number() OVER (PARTITION BY package_name, downloads ORDER BY server_day) AS spell
      FROM (SELECT DISTINCT * FROM download_counts WHERE package_name IS NOT NULL)
      JOIN snapshot_days USING (server_day))
GROUP BY package_name, downloads, spell
