SELECT shop_id, product_id, stat_time, sum(s.sales_amount)::DECIMAL(16, 2) AS sales_amount,
       sum(s.sales_volume)::BIGINT AS sales_volume, coalesce(sum(pay_buyer_num), 0)::BIGINT AS pay_buyers,
       coalesce(sum(product_visitor_num), 0)::BIGINT AS visitors
FROM sku_sales s WHERE s.sales_amount >= 0 AND s.sales_volume >= 0
GROUP BY ALL
