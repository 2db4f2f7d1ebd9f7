SELECT editor, sum(1 / number_of_tags / node_editors) AS credit,
       count(DISTINCT package_name) AS packages_touched,
       count(DISTINCT package_name) FILTER (package_editors = 1) AS packages_alone,
       count(DISTINCT package_name) FILTER (editor = tagged_by) AS packages_named
FROM (SELECT *, count(*) OVER (PARTITION BY package_name, node_id) AS node_editors,
             count(DISTINCT editor) OVER (PARTITION BY package_name) AS package_editors
      FROM (SELECT DISTINCT package_name, number_of_tags, tagged_by, node_id, updated_by AS editor
            FROM tags JOIN package_links ON packagename = package_name AND link_day = server_day
            WHERE node_id IS NOT NULL))
GROUP BY editor
