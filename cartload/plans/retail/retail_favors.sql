-- uses: shop_rows
SELECT id, cells['user_id'] AS user_id, cells['sku_id'] AS sku_id, create_time, create_day AS dt
FROM shop_rows WHERE source_table = 'favor_info'
