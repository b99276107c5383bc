SELECT category, avg(visit_count) AS avg_visit_count, avg(conversion_rate) AS avg_conversion_rate,
       avg(service_rating) AS avg_service_rating, avg(new_user_count) AS avg_new_user_count,
       avg(content_engagement) AS avg_content_engagement
FROM product_data WHERE product_id IS NOT NULL AND category IS NOT NULL
GROUP BY category
