WITH lists AS (
    SELECT *, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS list
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
items AS (SELECT item_id, list, least(len(list), 13) AS width FROM lists WHERE item_id IS NOT NULL AND len(list) > 0),
windows AS (
    SELECT doc_id, item_id, width, unnest(range(len(list) - width + 1)) AS place,
           unnest([array_to_string(list[n + 1:n + width], ' ') FOR n IN range(len(list) - width + 1)]) AS phrase
    FROM (FROM items UNION ALL BY NAME SELECT doc_id, list, width FROM lists, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL)
),
hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows doc JOIN windows item USING (phrase) WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, coalesce(len(list), 0) AS n_words FROM lists WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
