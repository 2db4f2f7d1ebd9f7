WITH RECURSIVE fit AS (
    SELECT 0 AS step, package_name, tagged_by, play_category, internal_rating,
           internal_rating - avg(internal_rating) OVER () AS residual,
           0::DOUBLE AS editor_effect, 0::DOUBLE AS category_effect
    FROM tags
    UNION ALL
    SELECT * REPLACE (step + 1 AS step,
                      sum(residual - editor_effect) OVER category / (count(*) OVER category + 5) AS category_effect)
    FROM (SELECT * REPLACE (sum(residual - category_effect) OVER editor / (count(*) OVER editor + 5) AS editor_effect)
          FROM fit WHERE step < 10
          WINDOW editor AS (PARTITION BY tagged_by))
    WINDOW category AS (PARTITION BY play_category)
)
SELECT package_name, tagged_by, editor_effect, category_effect, internal_rating - editor_effect AS adjusted_rating
FROM fit
WHERE step = 10
