-- Every window of every document is joined with the benchmark's; no position is skipped.
WITH words AS (
    SELECT doc_id, item_id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL
          SELECT NULL, item_id::VARCHAR, true, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(w), 10) AS n FROM words WHERE is_item AND len(w) > 0
), passages AS (
    SELECT doc_id, item_id, is_item, n, unnest(range(1, len(w) - n + 2)) AS place,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM words JOIN lengths ON NOT is_item OR n = least(len(w), 10)
), hits AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.place, d.place + d.n)) AS word
    FROM passages d JOIN passages b ON d.passage = b.passage AND b.is_item AND NOT d.is_item
), per_document AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, p.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN per_document p USING (doc_id)
WHERE NOT is_item
