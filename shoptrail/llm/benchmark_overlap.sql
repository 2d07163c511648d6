-- For each document, the words and benchmark items that it shares through windows of ten words.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS size
    FROM benchmark
    WHERE len(words) > 0
), windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items
), runs AS (
    -- One row per word: a list comprehension would copy all of a document's words for each of them.
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
), places AS (
    SELECT doc, size, place, array_to_string(run[1:size], ' ') AS passage
    FROM runs JOIN (SELECT DISTINCT size FROM items) ON size <= len(run)
), hit_words AS (
    SELECT doc, item_id, unnest(range(place, place + size)) AS word
    FROM places JOIN windows USING (size, passage)
), totals AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, totals.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals ON docs.doc = totals.doc
