-- uses: shop_rows
SELECT id, cells['user_id'] AS user_id, cells['sku_id'] AS sku_id, cells['sku_name'] AS sku_name,
       TRY_CAST(cells['sku_num'] AS BIGINT) AS sku_num
FROM shop_rows WHERE source_table = 'cart_info' AND cells['is_ordered'] = '0'
