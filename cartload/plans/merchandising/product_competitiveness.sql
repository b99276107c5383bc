-- uses: product_category_benchmarks
SELECT product_id, data_date, category,
       visit_count / nullif(avg_visit_count, 0) AS traffic_index,
       conversion_rate / nullif(avg_conversion_rate, 0) AS conversion_index,
       service_rating / nullif(avg_service_rating, 0) AS service_index,
       new_user_count / nullif(avg_new_user_count, 0) AS new_user_index,
       content_engagement / nullif(avg_content_engagement, 0) AS content_index,
       0.35 * traffic_index + 0.30 * conversion_index + 0.15 * service_index + 0.10 * new_user_index
           + 0.10 * content_index AS total_score
FROM product_data JOIN product_category_benchmarks USING (category)
WHERE product_id IS NOT NULL
