-- A regular expression whose matches are a text's words: the dictionary's Han words are tried longest first.
-- uses: master_rows
SELECT concat(string_agg(id || '|', '' ORDER BY length(id) DESC), '[\x{4e00}-\x{9fff}]|(?:[^\P{L}\x{4e00}-\x{9fff}]|\p{Nd})+') AS pattern
FROM master_rows WHERE source_table = 'dictionary_word' AND regexp_full_match(id, '[\x{4e00}-\x{9fff}]+')
