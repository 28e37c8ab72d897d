"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS nth
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), windows AS (
    SELECT doc_id, nth, lead(nth, 2) OVER doc AS last,
        [content, lead(content) OVER doc, lead(content, 2) OVER doc] AS contents
    FROM (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content FROM lines)
    WHERE content <> ''
    WINDOW doc AS (PARTITION BY doc_id ORDER BY nth)
), later AS (
    SELECT * FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, nth) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(nth, last + 1)) AS nth FROM later
), runs AS (
    SELECT doc_id, min(nth) AS first, max(nth) + 1 AS beyond
    FROM (SELECT *, nth - row_number() OVER (PARTITION BY doc_id ORDER BY nth) AS run FROM covered)
    GROUP BY doc_id, run
), removals AS (
    SELECT doc_id, sum(beyond - first) AS n_removed,
        string_agg(first || ':' || beyond, ',' ORDER BY first) AS removed
    FROM runs GROUP BY doc_id
), remainders AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY nth) AS remainder, count(*) AS n_left
    FROM lines ANTI JOIN covered USING (doc_id, nth) GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(remainder, '') END AS text,
    (coalesce(n_left, 0) + coalesce(n_removed, 0))::BIGINT AS n_lines,
    coalesce(n_removed, 0)::BIGINT AS n_removed, coalesce(removed, '') AS removed
FROM documents LEFT JOIN remainders USING (doc_id) LEFT JOIN removals USING (doc_id)
"""

_LOWERED = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark
), wanted AS (
    SELECT item_id, unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM items WHERE width > 0
), present AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS first,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)
), hits AS (
    SELECT doc_id, count(DISTINCT nth) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + width)) AS nth
        FROM present JOIN wanted USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^ \t-\r]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other, a.size + b.size = 2 * shared.size AS is_equal
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 80 * (a.size + b.size - shared.size)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
    coalesce((SELECT min(other) FROM links WHERE one = doc_id AND is_equal), doc_id) AS set_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""
