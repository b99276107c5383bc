-- uses: confirmed_line_versions, shop_versions
SELECT l.id, order_id, user_id, province_id, sku_id, a.cells['activity_id'] AS activity_id,
       a.cells['activity_rule_id'] AS activity_rule_id, c.cells['coupon_id'] AS coupon_id, date_id, sku_num,
       original_amount, activity_amount, coupon_amount, total_amount, l.ts_ms
FROM confirmed_line_versions l
LEFT JOIN shop_versions a ON a.source_table = 'order_detail_activity' AND a.cells['order_detail_id'] = l.id AND abs(a.ts_ms - l.ts_ms) <= 10000
LEFT JOIN shop_versions c ON c.source_table = 'order_detail_coupon' AND c.cells['order_detail_id'] = l.id AND abs(c.ts_ms - l.ts_ms) <= 10000
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, a.seq DESC, c.seq DESC) = 1
