WITH weekly AS (
    SELECT *, if(impression_7d > 0, install_7d / impression_7d, NULL) AS install_rate
    FROM (SELECT date_trunc('week', date)::DATE AS week_start, tag_segment, sum(tag_count)::BIGINT AS tag_count,
                 coalesce(sum(impression_7d), 0)::BIGINT AS impression_7d,
                 coalesce(sum(install_7d), 0)::BIGINT AS install_7d
          FROM segment_days WHERE server_day <= 5366 GROUP BY ALL)
)
SELECT w.*, if(t.install_rate > 0, w.install_rate / t.install_rate, NULL) AS rate_vs_total,
       if(p.install_rate > 0, w.install_rate / p.install_rate, NULL) AS rate_vs_previous
FROM weekly w
JOIN weekly t ON t.week_start = w.week_start AND t.tag_segment = 'Total'
LEFT JOIN weekly p ON p.week_start = w.week_start - 7 AND p.tag_segment = w.tag_segment
