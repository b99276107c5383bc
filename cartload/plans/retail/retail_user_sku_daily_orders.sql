-- uses: retail_fact_load, sku_catalogue
SELECT sku_id, date_id AS dt, user_id, count(*) AS order_count, coalesce(sum(sku_num), 0)::BIGINT AS order_num,
       coalesce(sum(COLUMNS('_amount$')), 0)::DECIMAL(16, 2),
       sku_name, tm_id, tm_name, category3_id, category2_id, category1_id, category3_name, category2_name, category1_name
FROM retail_fact_load LEFT JOIN sku_catalogue USING (sku_id)
GROUP BY ALL
