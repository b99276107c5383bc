-- Coupons with their age on the default day and whether their order was paid.
-- uses: shop_rows, paid_order_ids
SELECT id AS coupon_use_id, cells['activity_id'] AS activity_id, cells['user_id'] AS user_id,
       cells['coupon_status'] AS coupon_status, order_id AS paid_order_id,
       (DATE '2025-04-08' - (epoch_ms(TRY_CAST(cells['get_time'] AS BIGINT)) + INTERVAL 8 HOUR)::DATE)::INTEGER AS days_since_send
FROM shop_rows LEFT JOIN paid_order_ids ON order_id = cells['order_id']
WHERE source_table = 'coupon_use'
