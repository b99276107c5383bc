-- The first successful payment of each order.
-- uses: shop_rows
SELECT cells['order_id'] AS order_id, cells['user_id'] AS user_id, cells['payment_type'] AS payment_type,
       TRY_CAST(cells['total_amount'] AS DECIMAL(16, 2)) AS paid,
       epoch_ms(TRY_CAST(cells['callback_time'] AS BIGINT)) AS callback_time,
       (callback_time + INTERVAL 8 HOUR)::DATE AS callback_day
FROM shop_rows
WHERE source_table = 'payment_info' AND cells['payment_status'] = '1602' AND callback_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY callback_time, id) = 1
