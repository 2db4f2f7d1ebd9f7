WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY x) AS i, count(*) OVER (PARTITION BY week_start) AS n
    FROM (SELECT week_start, app, sum(impression) AS x FROM weekly_tracking WHERE app IS NOT NULL GROUP BY ALL)
    WHERE x > 0
)
SELECT week_start, count(*) AS app_count, sum(x)::BIGINT AS impressions,
       sum(x) FILTER (i > n - ceil(n / 100)) / sum(x) AS top_share,
       sum((2 * i - n - 1) * x) / (count(*) * sum(x)) AS gini,
       coalesce(sum(x) FILTER (date < week_start), 0) / sum(x) AS tagged_share
FROM ranked LEFT JOIN tags ON package_name = app
GROUP BY week_start
