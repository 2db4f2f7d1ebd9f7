SELECT (grouping(week_start) + grouping(app_type) + grouping(play_category))::INT AS rollup_level,
       week_start, app_type, play_category,
       coalesce(sum(impression), 0)::BIGINT AS impressions, coalesce(sum(detail), 0)::BIGINT AS details,
       coalesce(sum(market), 0)::BIGINT AS markets, coalesce(sum(install), 0)::BIGINT AS installs,
       coalesce(sum(samedayuninstall), 0)::BIGINT AS uninstalls,
       if(impressions > 0, details / impressions, NULL) AS detail_rate,
       if(impressions > 0, installs / impressions, NULL) AS install_rate
FROM weekly_tracking LEFT JOIN named_apps ON package_name = app
GROUP BY ROLLUP (week_start, app_type, play_category)
HAVING count(*) > 0
