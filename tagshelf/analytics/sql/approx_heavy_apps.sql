SELECT *, sum(impressions) OVER (PARTITION BY week_start)::BIGINT AS week_impressions
FROM (SELECT week_start, app, sum(impression)::BIGINT AS impressions
      FROM weekly_tracking WHERE app IS NOT NULL AND impression > 0 GROUP BY ALL)
QUALIFY impressions * 100 >= week_impressions
