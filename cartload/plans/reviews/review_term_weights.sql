-- uses: word_pattern, master_rows
WITH counts AS (
    SELECT review_id, dataset, term, count(*) AS term_count
    FROM (
        SELECT review_id, dataset,
               lower(unnest(regexp_extract_all(concat(title, ' ', review_text), (SELECT pattern FROM word_pattern)))) AS term
        FROM product_reviews
    )
    WHERE term NOT IN (SELECT id FROM master_rows WHERE source_table = 'stop_word')
    GROUP BY ALL
), vocabulary AS (
    SELECT term, 1 + ln((1 + (SELECT count(*) FROM product_reviews WHERE dataset = 'train')) / (1 + count(*))) AS idf
    FROM counts WHERE dataset = 'train' GROUP BY term ORDER BY sum(term_count) DESC, term LIMIT 500
)
SELECT review_id, term, term_count, term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY review_id)) AS weight
FROM counts JOIN vocabulary USING (term)
