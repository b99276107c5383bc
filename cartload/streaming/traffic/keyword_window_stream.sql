-- uses: log_views, word_pattern
SELECT opens::VARCHAR AS stt, (opens + INTERVAL 3 DAY)::VARCHAR AS edt, opens::DATE AS cur_date, keyword, count(*) AS keyword_count
FROM (
    SELECT (DATE '1970-01-01' + ((dt - DATE '1970-01-01') // 3 * 3)::INTEGER)::TIMESTAMP AS opens,
           lower(unnest(regexp_extract_all(item, (SELECT pattern FROM word_pattern)))) AS keyword
    FROM log_views WHERE last_page_id = 'search' AND item_type = 'keyword'
)
GROUP BY ALL
