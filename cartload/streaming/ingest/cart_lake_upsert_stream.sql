-- arg_max skips null values.
-- uses: shop_log
SELECT id, (epoch_ms(l.ts_ms) + INTERVAL 8 HOUR)::DATE AS ds, arg_max(cells['user_id'], seq) AS user_id,
       arg_max(cells['sku_id'], seq) AS sku_id, arg_max(cells['sku_name'], seq) AS sku_name,
       arg_max(TRY_CAST(cells['sku_num'] AS INTEGER), seq) AS sku_num,
       arg_max(TRY_CAST(cells['is_ordered'] AS INTEGER), seq) AS is_ordered,
       arg_max(TRY_CAST(cells['create_time'] AS BIGINT), seq) AS create_time,
       arg_max(TRY_CAST(cells['operate_time'] AS BIGINT), seq) AS operate_time, max(l.ts_ms) AS ts_ms
FROM shop_log l WHERE source_table = 'cart_info' AND op IN ('c', 'u')
GROUP BY id, ds
