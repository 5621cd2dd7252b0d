"""Straightforward DuckDB implementations of the corpus reports that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS MATERIALIZED (
    SELECT is_item, id, n, start, list(word) OVER (
        PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT is_item, id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS start
        FROM worded
    )
), windows AS (
    SELECT id, ahead FROM placed WHERE is_item AND len(ahead) = least(n, 10)
), hits AS (
    SELECT placed.id, windows.id::VARCHAR AS item, unnest(range(start, start + size)) AS position
    FROM placed
    CROSS JOIN (SELECT DISTINCT len(ahead) AS size FROM windows)
    JOIN windows ON windows.ahead = placed.ahead[:size]
    WHERE NOT is_item
), totals AS (
    SELECT id, count(DISTINCT position) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

REPEATED_LINES = r"""
WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(pieces) AS content, generate_subscripts(pieces, 1) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS pieces FROM documents)
), filled AS (
    SELECT doc_id, line, regexp_replace(content, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare
    FROM lines WHERE bare != ''
), runs AS (
    SELECT doc_id, line AS first, lead(line, 2) OVER ordered AS last,
        [bare, lead(bare) OVER ordered, lead(bare, 2) OVER ordered] AS run
    FROM filled WINDOW ordered AS (PARTITION BY doc_id ORDER BY line)
), later_runs AS (
    FROM runs WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1
), later AS (
    SELECT doc_id, line, true AS gone, bool_or(in_run) AS in_run
    FROM (
        SELECT doc_id, unnest(range(first, last + 1)) AS line, true AS in_run FROM later_runs
        UNION ALL
        SELECT doc_id, line, false FROM filled
        QUALIFY row_number() OVER (PARTITION BY bare ORDER BY doc_id, line) > 1
    ) GROUP BY doc_id, line
), marked AS (
    SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY line) IS NULL AS opens
    FROM lines LEFT JOIN later USING (doc_id, line)
)
SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed, count(*) FILTER (opens) AS n_runs,
    coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (gone IS NULL), '') AS text,
    count(*) FILTER (in_run) AS n_in_runs
FROM marked GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id != last_id AS is_revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, last_id, NULL) AS refers_to
FROM judged
"""

EXACT_DUPLICATES = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalized WINDOW equal AS (PARTITION BY content)
"""
