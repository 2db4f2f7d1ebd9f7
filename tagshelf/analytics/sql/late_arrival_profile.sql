SELECT table_name, delay_days, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY table_name ORDER BY delay_days)
           / sum(count(*)) OVER (PARTITION BY table_name) AS arrived_share
FROM (SELECT 'tlink' AS table_name, loaded_day - link_day AS delay_days FROM dated_links
      UNION ALL
      SELECT 'tracking', loaded_day - day FROM tracking)
WHERE delay_days IS NOT NULL
GROUP BY table_name, delay_days
