WITH docs AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents),
bytes AS (SELECT doc_id, place, digits[2 * place + 1:2 * place + 400] AS ahead FROM docs, range(n_bytes) AS places(place)),
starts AS (SELECT doc_id, place, ahead[1:2] AS byte, len(ahead) = 400 AND count(*) OVER (PARTITION BY ahead) > 1 AS repeats FROM bytes),
marks AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM starts),
runs AS (SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marks)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM docs LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
