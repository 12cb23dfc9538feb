"""Reference implementations of the corpus queries in DuckDB SQL, over the same tables."""

# Joins all document n-grams to all benchmark item n-grams directly, without fingerprinting.
BENCHMARK_OVERLAP = r"""
WITH spelt AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), places AS (
    SELECT doc_id, item_id, is_item, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i : i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM spelt
    JOIN (SELECT DISTINCT least(len(words), 13) AS size FROM spelt WHERE is_item) sizes
        ON size > 0 AND (NOT is_item OR size = least(len(words), 13))
), hits AS (
    SELECT doc.doc_id, item.item_id::VARCHAR AS item_id,
        unnest(range(doc.place, doc.place + doc.size)) AS word
    FROM places doc JOIN places item ON doc.phrase = item.phrase
    WHERE item.is_item AND NOT doc.is_item
), tally AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM spelt LEFT JOIN tally USING (doc_id) WHERE NOT is_item
"""
