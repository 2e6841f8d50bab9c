"""Independent DuckDB SQL reference implementations of two queries. Not designed to scale."""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""

SIMILARITY_COMPONENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), numbered AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead) AS shingle
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i)
    QUALIFY i = 1 OR i <= n - 2
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY a, b
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.size + y.size - common)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = sizes.doc_id) AS n_links
FROM sizes
"""
