-- DuckDB's levenshtein counts bytes, so it only narrows the search. The exact test is that two texts are equal
-- once at most one character is cut from each at the same place.
WITH unmatched AS (
    SELECT package_name AS typed_name, lower(trim(package_name, ' ' || chr(9) || chr(160))) AS a
    FROM queued_names ANTI JOIN named_apps USING (package_name)
),
near AS (
    SELECT typed_name, packagename, (a <> b)::INT AS edit_distance
    FROM (SELECT *, unnest([length(a) - 1, length(a), length(a) + 1]) AS wanted_length FROM unmatched)
    JOIN (SELECT packagename, lower(packagename) AS b FROM apps) ON length(b) = wanted_length
    WHERE CASE WHEN levenshtein(a, b) <= 4 THEN list_bool_or([
        left(a, i) = left(b, i)
            AND substr(a, i + 1 + (length(a) >= length(b))::INT) = substr(b, i + 1 + (length(b) >= length(a))::INT)
        FOR i IN range(length(a) + 1)]) END
    QUALIFY rank() OVER (PARTITION BY typed_name ORDER BY edit_distance) = 1
)
SELECT typed_name, min(packagename) AS suggested_package, edit_distance, count(packagename) AS candidates
FROM unmatched LEFT JOIN near USING (typed_name)
GROUP BY ALL
