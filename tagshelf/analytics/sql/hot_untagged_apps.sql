SELECT package_name, count(*)::INT AS recent_tiers, max(tier) AS top_tier, arg_max(first_day, tier) AS top_tier_day,
       package_name IN (FROM queued_names) AS queued
FROM refreshed_stamps SEMI JOIN listed_apps USING (package_name) ANTI JOIN tags USING (package_name)
WHERE first_day BETWEEN 5360 AND 5374
GROUP BY package_name
HAVING count(*) >= 2
