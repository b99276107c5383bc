WITH RECURSIVE lists AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS list
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(list[place:place + 3], ' ') FOR place IN range(1, greatest(len(list) - 2, 2))]) AS shingle
    FROM lists WHERE len(list) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT a.doc_id, b.doc_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.* FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reach AS (SELECT doc_id, doc_id AS reached FROM documents UNION SELECT other, reached FROM reach JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
