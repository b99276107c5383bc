-- uses: graded_products
SELECT product_id, data_date, grade, total_amount,
       CASE WHEN price < 100 THEN '0-100' WHEN price < 500 THEN '100-500' WHEN price < 1000 THEN '500-1000'
            WHEN price >= 1000 THEN '1000+' END AS price_band,
       sales_volume,
       CASE WHEN visit_count = 0 THEN 0
            ELSE round(sales_volume * 10000::DOUBLE / visit_count)::BIGINT * 0.0001 END::DECIMAL(16, 4) AS visit_sales_rate
FROM graded_products
