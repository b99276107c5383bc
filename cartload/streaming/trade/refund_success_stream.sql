-- uses: shop_versions, shop_codes
WITH updates AS (
    SELECT *, if(source_table = 'order_info', 'order_status', 'refund_status') AS status_cell, cells[status_cell] AS status
    FROM shop_versions WHERE op = 'u' AND before_row[status_cell] IS NOT NULL
)
SELECT p.id, o.cells['user_id'] AS user_id, o.id AS order_id, p.cells['sku_id'] AS sku_id, o.cells['province_id'] AS province_id,
       name AS payment_type_name, (epoch_ms(TRY_CAST(p.cells['callback_time'] AS BIGINT)) + INTERVAL 8 HOUR)::DATE AS date_id,
       TRY_CAST(p.cells['callback_time'] AS BIGINT) AS callback_time, TRY_CAST(r.cells['refund_num'] AS BIGINT) AS refund_num,
       TRY_CAST(p.cells['total_amount'] AS DECIMAL(16, 2)) AS refund_amount, p.ts_ms
FROM updates p
JOIN updates r ON r.source_table = 'order_refund_info' AND r.status = '0705' AND abs(r.ts_ms - p.ts_ms) <= 5000
              AND r.cells['order_id'] = p.cells['order_id'] AND r.cells['sku_id'] = p.cells['sku_id']
JOIN updates o ON o.source_table = 'order_info' AND o.status = '1006' AND abs(o.ts_ms - p.ts_ms) <= 5000 AND o.id = p.cells['order_id']
JOIN shop_codes ON code = p.cells['payment_type']
WHERE p.source_table = 'refund_payment' AND p.status = '1602'
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY p.seq DESC, r.seq DESC, o.seq DESC) = 1
