-- uses: shop_rows
WITH attached AS (
    SELECT source_table, cells FROM shop_rows WHERE source_table IN ('order_detail_activity', 'order_detail_coupon')
    QUALIFY seq = max(seq) OVER (PARTITION BY source_table, cells['order_detail_id'])
)
SELECT l.id, l.cells['order_id'] AS order_id, o.cells['user_id'] AS user_id, l.cells['sku_id'] AS sku_id,
       o.cells['province_id'] AS province_id, a.cells['activity_id'] AS activity_id,
       a.cells['activity_rule_id'] AS activity_rule_id, c.cells['coupon_id'] AS coupon_id,
       l.create_day AS date_id, l.create_time, TRY_CAST(l.cells['sku_num'] AS BIGINT) AS sku_num,
       (sku_num * TRY_CAST(l.cells['order_price'] AS DECIMAL(16, 2)))::DECIMAL(16, 2) AS original_amount,
       coalesce(TRY_CAST(l.cells['split_activity_amount'] AS DECIMAL(16, 2)), 0) AS activity_amount,
       coalesce(TRY_CAST(l.cells['split_coupon_amount'] AS DECIMAL(16, 2)), 0) AS coupon_amount,
       TRY_CAST(l.cells['split_total_amount'] AS DECIMAL(16, 2)) AS total_amount
FROM shop_rows l
LEFT JOIN shop_rows o ON o.source_table = 'order_info' AND o.id = l.cells['order_id']
LEFT JOIN attached a ON a.source_table = 'order_detail_activity' AND a.cells['order_detail_id'] = l.id
LEFT JOIN attached c ON c.source_table = 'order_detail_coupon' AND c.cells['order_detail_id'] = l.id
WHERE l.source_table = 'order_detail'
