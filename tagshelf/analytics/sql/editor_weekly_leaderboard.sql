WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY packages DESC, nodes DESC, tagged_by)::INT AS rank_no,
           packages / sum(packages) OVER (PARTITION BY week_start) AS week_share
    FROM (SELECT date_trunc('week', date)::DATE AS week_start, tagged_by, count(*) AS packages,
                 sum(number_of_tags)::BIGINT AS nodes
          FROM tags GROUP BY ALL)
)
SELECT r.week_start, r.tagged_by, r.rank_no, r.packages, r.nodes, p.rank_no AS previous_rank, r.week_share
FROM ranked r LEFT JOIN ranked p ON p.tagged_by = r.tagged_by AND p.week_start = r.week_start - 7
WHERE r.rank_no <= 10
