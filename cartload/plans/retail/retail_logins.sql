-- uses: retail_page_views
SELECT * EXCLUDE (is_new, page_id, last_page_id, item, item_type, during_time)
FROM retail_page_views
WHERE user_id <> '' AND (last_page_id IS NULL OR last_page_id IN ('', 'login'))
