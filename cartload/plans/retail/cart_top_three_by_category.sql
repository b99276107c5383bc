-- uses: retail_waiting_carts, sku_catalogue
SELECT category3_id, category3_name, category2_name, category1_name, sku_id, sku_name, cart_num,
       (rank() OVER (PARTITION BY category3_id ORDER BY cart_num DESC))::INTEGER AS rk
FROM (SELECT sku_id, coalesce(sum(sku_num), 0)::BIGINT AS cart_num FROM retail_waiting_carts WHERE sku_id IS NOT NULL GROUP BY ALL)
LEFT JOIN sku_catalogue USING (sku_id)
QUALIFY rk <= 3
