-- uses: order_detail_stream, shop_versions
SELECT l.id, order_id, user_id, sku_id, (epoch_ms(TRY_CAST(cells['operate_time'] AS BIGINT)) + INTERVAL 8 HOUR)::DATE AS date_id,
       TRY_CAST(cells['operate_time'] AS BIGINT) AS cancel_time, sku_num, original_amount, activity_amount, coupon_amount,
       total_amount, c.ts_ms
FROM order_detail_stream l JOIN shop_versions c ON c.id = order_id AND abs(c.ts_ms - l.ts_ms) <= 1805000
WHERE source_table = 'order_info' AND op = 'u' AND before_row['order_status'] = '1001' AND cells['order_status'] = '1003'
QUALIFY seq = max(seq) OVER (PARTITION BY l.id)
