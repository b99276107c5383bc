-- uses: shop_rows
SELECT id, cells['user_id'] AS user_id, cells['sku_id'] AS sku_id, TRY_CAST(cells['sku_num'] AS BIGINT) AS sku_num,
       create_time, create_day AS dt
FROM shop_rows WHERE source_table = 'cart_info'
