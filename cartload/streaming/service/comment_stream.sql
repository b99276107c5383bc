-- uses: shop_versions, shop_codes
SELECT id, cells['user_id'] AS user_id, cells['sku_id'] AS sku_id, code AS appraise, name AS appraise_name,
       cells['comment_txt'] AS comment_txt, ts_ms
FROM shop_versions JOIN shop_codes ON code = cells['appraise']
WHERE source_table = 'comment_info'
QUALIFY seq = max(seq) OVER (PARTITION BY id)
