WITH climbs AS (
    SELECT from_tier, to_tier, coalesce(server_day < b.first_day, false) AS tagged, b.first_day - a.first_day AS days
    FROM (SELECT tier AS from_tier, lead(tier) OVER (ORDER BY tier) AS to_tier FROM tiers)
    JOIN stamps a ON a.tier = from_tier
    JOIN stamps b ON b.tier = to_tier AND b.package_name = a.package_name AND b.first_day > a.first_day
    LEFT JOIN tags t ON t.package_name = a.package_name
)
SELECT from_tier, to_tier, tagged, count(*) AS packages, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days
FROM climbs
GROUP BY ALL
