WITH reviews AS (
    SELECT *, epoch_ms(1000 * epoch_seconds) AS posted, coalesce(string_split(category_path, '-')[1], 'unknown') AS level1,
           coalesce(string_split(category_path, '-')[2], 'unknown') AS level2
    FROM product_reviews
), fitted AS (
    SELECT list(DISTINCT level1 ORDER BY level1) AS names1, list(DISTINCT level2 ORDER BY level2) AS names2
    FROM reviews WHERE dataset = 'train'
)
SELECT review_id, coalesce(year(posted), 0)::INTEGER AS review_year, coalesce(month(posted), 0)::INTEGER AS review_month,
       coalesce(day(posted), 0)::INTEGER AS review_day, coalesce(hour(posted), 0)::INTEGER AS review_hour,
       coalesce(isodow(posted) - 1, 0)::INTEGER AS review_weekday, coalesce(length(title), 0)::INTEGER AS title_length,
       coalesce(length(review_text), 0)::INTEGER AS text_length, title_length + text_length AS total_length,
       coalesce(list_position((SELECT names1 FROM fitted), level1), 0) - 1 AS category1_code,
       coalesce(list_position((SELECT names2 FROM fitted), level2), 0) - 1 AS category2_code
FROM reviews
