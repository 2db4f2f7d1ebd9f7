WITH treated_apps AS (SELECT package_name, play_category, server_day FROM tags WHERE server_day <= 5366),
control_apps AS (
    SELECT package_name, c.play_category, server_day
    FROM (FROM listed_apps ANTI JOIN tags USING (package_name)) c
    JOIN (SELECT DISTINCT play_category, server_day FROM treated_apps) t
      ON t.play_category IS NOT DISTINCT FROM c.play_category
),
changes AS (
    SELECT package_name, play_category, server_day, is_treated,
           coalesce(sum(install) FILTER (day - server_day BETWEEN 1 AND 7), 0)
               - coalesce(sum(install) FILTER (server_day - day BETWEEN 1 AND 7), 0) AS change
    FROM (SELECT *, true AS is_treated FROM treated_apps UNION ALL SELECT *, false FROM control_apps)
    LEFT JOIN tracking ON app = package_name
    GROUP BY ALL
)
SELECT server_day, play_category, count(*) FILTER (is_treated) AS treated, count(*) FILTER (NOT is_treated) AS controls,
       avg(change) FILTER (is_treated) AS treated_change, avg(change) FILTER (NOT is_treated) AS control_change,
       treated_change - control_change AS effect
FROM changes
GROUP BY server_day, play_category
