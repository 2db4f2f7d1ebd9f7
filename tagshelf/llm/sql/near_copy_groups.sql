WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM (SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (row_no) GROUP BY ALL
), linked AS (
    SELECT one, other
    FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) WHERE a.row_no != b.row_no GROUP BY ALL)
    JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT row_no, doc_id FROM sizes
    UNION
    SELECT other, doc_id FROM reached JOIN linked ON one = row_no
)
SELECT doc_id, n_shingles, (SELECT min(doc_id) FROM reached WHERE reached.row_no = sizes.row_no) AS component_id,
       (SELECT count(*) FROM linked WHERE one = row_no) AS n_links
FROM sizes
