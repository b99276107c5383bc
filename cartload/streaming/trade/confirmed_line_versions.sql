-- Line versions with the last version of their order within ten seconds.
-- uses: shop_versions
SELECT l.id, o.id AS order_id, o.cells['user_id'] AS user_id, o.cells['province_id'] AS province_id, l.cells['sku_id'] AS sku_id,
       (epoch_ms(TRY_CAST(l.cells['create_time'] AS BIGINT)) + INTERVAL 8 HOUR)::DATE AS date_id,
       TRY_CAST(l.cells['sku_num'] AS BIGINT) AS sku_num,
       (sku_num * TRY_CAST(l.cells['order_price'] AS DECIMAL(16, 2)))::DECIMAL(16, 2) AS original_amount,
       TRY_CAST(l.cells['split_activity_amount'] AS DECIMAL(16, 2)) AS activity_amount,
       TRY_CAST(l.cells['split_coupon_amount'] AS DECIMAL(16, 2)) AS coupon_amount,
       TRY_CAST(l.cells['split_total_amount'] AS DECIMAL(16, 2)) AS total_amount, l.ts_ms, l.seq
FROM shop_versions l
JOIN shop_versions o ON o.source_table = 'order_info' AND o.id = l.cells['order_id'] AND abs(o.ts_ms - l.ts_ms) <= 10000
WHERE l.source_table = 'order_detail'
QUALIFY o.seq = max(o.seq) OVER (PARTITION BY l.seq)
