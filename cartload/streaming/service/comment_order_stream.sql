-- uses: shop_log, shop_versions, shop_codes
SELECT c.change_id AS comment_change_id, o.change_id AS order_change_id, c.id, o.id AS order_id, c.cells['user_id'] AS user_id,
       c.cells['sku_id'] AS sku_id, c.ts_ms, (epoch_ms(c.ts_ms) + INTERVAL 8 HOUR)::DATE AS ds, coalesce(name, 'N/A') AS dic_name,
       o.cells['order_status'] AS info_order_status, o.cells['consignee'] AS info_consignee,
       TRY_CAST(o.cells['total_amount'] AS DECIMAL(16, 2)) AS info_total_amount,
       if(length(o.cells['trade_body']) > 20, left(o.cells['trade_body'], 20) || '...', o.cells['trade_body']) AS product_text,
       concat('Rated ', dic_name, ': ', product_text) AS template_text
FROM shop_versions c
JOIN shop_log o ON o.source_table = 'order_info' AND o.id = c.cells['order_id'] AND abs(o.ts_ms - c.ts_ms) <= 60000
LEFT JOIN shop_codes ON code = c.cells['appraise']
WHERE c.source_table = 'comment_info'
