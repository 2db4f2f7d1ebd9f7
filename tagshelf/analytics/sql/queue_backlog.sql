WITH queue_entries AS (
    SELECT sheet, package_name,
           min(CASE WHEN regexp_full_match(added_on, '\d{4}-\d\d-\d\d') THEN try_strptime(added_on, '%Y-%m-%d')
                    WHEN regexp_full_match(added_on, '\d\d?/\d\d?/\d{4}') THEN try_strptime(added_on, '%m/%d/%Y')
               END)::DATE - DATE '2000-01-01' AS added_day
    FROM editor_tag_queue WHERE package_name <> '' GROUP BY ALL
)
SELECT sheet,
       CASE WHEN server_day IS NOT NULL THEN 'tagged' WHEN id IS NULL THEN 'unknown'
            WHEN status = 2 THEN 'delisted' ELSE 'waiting' END AS entry_state,
       count(*) AS entries, count(added_day) AS dated_entries,
       avg(coalesce(server_day, 5375) - added_day) AS mean_wait_days,
       max(coalesce(server_day, 5375) - added_day)::INT AS max_wait_days
FROM queue_entries LEFT JOIN tags USING (package_name) LEFT JOIN named_apps USING (package_name)
GROUP BY ALL
