-- uses: shop_rows, order_payments
WITH finishes AS (
    SELECT cells['order_id'] AS order_id, epoch_ms(min(TRY_CAST(cells['operate_time'] AS BIGINT))) AS finish_time
    FROM shop_rows WHERE source_table = 'order_status_log' AND cells['order_status'] = '1004' GROUP BY ALL
)
SELECT o.id AS order_id, cells['user_id'] AS user_id, cells['province_id'] AS province_id,
       create_time AS order_time, create_day AS order_date, callback_time AS payment_time, callback_day AS payment_date,
       finish_time, (finish_time + INTERVAL 8 HOUR)::DATE AS finish_date,
       TRY_CAST(cells['original_total_amount'] AS DECIMAL(16, 2)) AS original_amount,
       coalesce(TRY_CAST(cells['activity_reduce_amount'] AS DECIMAL(16, 2)), 0) AS activity_amount,
       coalesce(TRY_CAST(cells['coupon_reduce_amount'] AS DECIMAL(16, 2)), 0) AS coupon_amount,
       TRY_CAST(cells['total_amount'] AS DECIMAL(16, 2)) AS total_amount, coalesce(paid, 0) AS payment_amount
FROM shop_rows o
LEFT JOIN order_payments p ON p.order_id = o.id
LEFT JOIN finishes f ON f.order_id = o.id
WHERE source_table = 'order_info'
