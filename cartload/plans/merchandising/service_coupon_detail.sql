-- uses: service_offers, sent_coupons, shop_rows
SELECT activity_id, r.id AS rule_id, l.id AS link_id, coupon_use_id, l.cells['sku_id'] AS sku_id,
       (price - TRY_CAST(r.cells['benefit_amount'] AS DECIMAL(16, 2)))::DECIMAL(16, 2) AS net_price,
       user_id, coupon_status, paid_order_id IS NOT NULL AS is_paid, days_since_send, activity_status
FROM service_offers
LEFT JOIN sent_coupons USING (activity_id)
LEFT JOIN shop_rows r ON r.source_table = 'activity_rule' AND r.cells['activity_id'] = activity_id
LEFT JOIN shop_rows l ON l.source_table = 'activity_sku' AND l.cells['activity_id'] = activity_id
LEFT JOIN sku_info s ON s.sku_id = l.cells['sku_id']
