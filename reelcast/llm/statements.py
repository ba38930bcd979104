"""Reference SQL implementations of selected reports, in the DuckDB dialect.

The queries assume unique ids. Tests compare the report output against their results.
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS recurs FROM windows
), covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), runs AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS run FROM split
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM runs
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (run)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

ARCHIVED_PAGES_SQL = r"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substring(digest, 1 + 10 * (i // 8), 10))::BIGINT >> (35 - 5 * (i % 8))) & 31)
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM (SELECT *, sha1(payload) AS digest FROM payloads)
"""

# `paths` is a subquery that returns each conv_id with its `turns` as a list of [role, text].
PREFIX_TRIE_SQL_TEMPLATE = r"""
WITH paths AS ({paths}), members AS (
    SELECT conv_id, depth, turns[:depth] AS prefix, depth = len(turns) AS is_end
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM paths)
), nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs, count(*) FILTER (is_end) AS n_ends,
           sha256(coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (is_end), '')) AS ends_sha256,
           len(regexp_extract_all(coalesce(prefix[-1][2], ''), '[^\x20\x09-\x0D]+')) AS n_words
    FROM members GROUP BY prefix, depth
), ancestry AS (
    SELECT *, prefix[:top_depth] AS top FROM (SELECT *, unnest(range(depth + 1)) AS top_depth FROM nodes)
), families AS (
    SELECT top AS prefix, count(*) FILTER (depth = top_depth + 1) AS n_children FROM ancestry GROUP BY top
), subtrees AS (
    SELECT top AS prefix, count(*) FILTER (n_children = 0) AS n_leaves, sum((n_convs - 1) * n_words) AS saved_tokens
    FROM ancestry JOIN families USING (prefix) GROUP BY top
)
SELECT nodes.conv_id, nodes.depth, parent.conv_id AS parent_conv_id, nodes.n_convs, n_children, n_leaves,
       saved_tokens::BIGINT AS saved_tokens, nodes.ends_sha256, nodes.n_ends, nodes.n_words
FROM nodes JOIN families USING (prefix) JOIN subtrees USING (prefix)
LEFT JOIN nodes AS parent ON parent.depth = nodes.depth - 1 AND parent.prefix = nodes.prefix[:nodes.depth - 1]
"""

SHARED_PREFIXES_SQL = PREFIX_TRIE_SQL_TEMPLATE.format(paths="""
    SELECT conv_id, list([coalesce(role, ''), coalesce(text, '')]
                         ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')) AS turns
    FROM conversations WHERE conv_id IS NOT NULL GROUP BY conv_id
    """)

BENCHMARK_MATCHES_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), counts AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY id, term
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM counts
), postings AS (
    SELECT doc_id, term, tf,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
           10 + (90 * sum(tf) OVER (PARTITION BY doc_id) * n_documents) // n_terms AS m
    FROM counts, totals
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) JOIN postings USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
