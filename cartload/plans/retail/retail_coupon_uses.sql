-- uses: shop_rows
SELECT id, cells['coupon_id'] AS coupon_id, cells['user_id'] AS user_id, cells['order_id'] AS order_id,
       epoch_ms(TRY_CAST(cells['used_time'] AS BIGINT)) AS used_time, (used_time + INTERVAL 8 HOUR)::DATE AS dt
FROM shop_rows WHERE source_table = 'coupon_use' AND used_time IS NOT NULL
