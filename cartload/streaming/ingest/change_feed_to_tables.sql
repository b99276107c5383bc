-- uses: shop_rows
SELECT id, cells['user_id'] AS user_id, cells['province_id'] AS province_id, cells['order_status'] AS order_status,
       TRY_CAST(cells['original_total_amount'] AS DECIMAL(16, 2)) AS original_total_amount,
       TRY_CAST(cells['total_amount'] AS DECIMAL(16, 2)) AS total_amount, create_time,
       epoch_ms(TRY_CAST(cells['operate_time'] AS BIGINT)) AS operate_time, op AS last_op, ts_ms
FROM shop_rows WHERE source_table = 'order_info'
