-- uses: order_detail_stream, shop_versions, shop_codes
SELECT l.id AS order_detail_id, order_id, user_id, sku_id, code AS payment_type, name AS payment_type_name,
       TRY_CAST(cells['callback_time'] AS BIGINT) AS callback_time, sku_num, original_amount, activity_amount, coupon_amount,
       total_amount AS payment_amount, p.ts_ms
FROM order_detail_stream l
JOIN shop_versions p ON cells['order_id'] = order_id AND l.ts_ms BETWEEN p.ts_ms - 1800000 AND p.ts_ms + 5000
JOIN shop_codes ON code = cells['payment_type']
WHERE source_table = 'payment_info' AND op = 'u' AND cells['payment_status'] = '1602'
QUALIFY seq = max(seq) OVER (PARTITION BY l.id)
