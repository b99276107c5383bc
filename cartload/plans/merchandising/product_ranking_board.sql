-- uses: product_daily_sales
SELECT *, (round(pay_buyers * 10000::DOUBLE / nullif(visitors, 0))::BIGINT * 0.0001)::DECIMAL(16, 4) AS pay_conversion_rate,
       row_number() OVER (ORDER BY sales_amount DESC, shop_id NULLS LAST, product_id NULLS LAST) AS sales_rank,
       row_number() OVER (PARTITION BY category_id
                          ORDER BY sales_amount DESC, shop_id NULLS LAST, product_id NULLS LAST) AS category_rank
FROM (
    SELECT shop_id, product_id, (SELECT min(category3_id) FROM sku_info WHERE spu_id = product_id) AS category_id,
           sum(sales_amount)::DECIMAL(16, 2) AS sales_amount, sum(sales_volume)::BIGINT AS sales_volume,
           sum(pay_buyers)::BIGINT AS pay_buyers, sum(visitors)::BIGINT AS visitors
    FROM product_daily_sales WHERE stat_time BETWEEN DATE '2025-04-08' - 29 AND DATE '2025-04-08'
    GROUP BY shop_id, product_id
)
