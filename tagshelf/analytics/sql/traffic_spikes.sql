WITH daily AS (
    SELECT app, day, sum(impression)::BIGINT AS impressions FROM tracking WHERE impression IS NOT NULL GROUP BY ALL
)
SELECT d.app, d.day AS tracking_day, d.impressions, count(*)::INT AS baseline_days,
       avg(b.impressions) AS baseline_mean, d.impressions / baseline_mean AS spike_ratio
FROM daily d JOIN daily b ON b.app = d.app AND d.day - b.day BETWEEN 1 AND 14
GROUP BY d.app, d.day, d.impressions
HAVING count(*) >= 7 AND sum(b.impressions) > 0 AND d.impressions * count(*) > 5 * sum(b.impressions)
