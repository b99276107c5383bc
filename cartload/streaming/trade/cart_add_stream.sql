-- uses: shop_versions
SELECT change_id, id, cells['user_id'] AS user_id, cells['sku_id'] AS sku_id,
       TRY_CAST(cells['sku_num'] AS INTEGER) - if(op = 'u', TRY_CAST(before_row['sku_num'] AS INTEGER), 0) AS sku_num, ts_ms
FROM shop_versions WHERE source_table = 'cart_info' AND (op <> 'u' OR sku_num > 0)
