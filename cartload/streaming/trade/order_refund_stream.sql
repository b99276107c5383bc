-- uses: shop_versions, shop_codes
SELECT r.id, r.cells['user_id'] AS user_id, o.id AS order_id, r.cells['sku_id'] AS sku_id, o.cells['province_id'] AS province_id,
       (epoch_ms(TRY_CAST(r.cells['create_time'] AS BIGINT)) + INTERVAL 8 HOUR)::DATE AS date_id,
       kind.name AS refund_type_name, why.name AS refund_reason_name, r.cells['refund_reason_txt'] AS refund_reason_txt,
       TRY_CAST(r.cells['refund_num'] AS BIGINT) AS refund_num,
       TRY_CAST(r.cells['refund_amount'] AS DECIMAL(16, 2)) AS refund_amount, r.ts_ms
FROM shop_versions r
JOIN shop_versions o ON o.source_table = 'order_info' AND o.id = r.cells['order_id'] AND abs(o.ts_ms - r.ts_ms) <= 10000
                    AND o.before_row['order_status'] IS NOT NULL AND o.cells['order_status'] = '1005'
JOIN shop_codes kind ON kind.code = r.cells['refund_type']
JOIN shop_codes why ON why.code = r.cells['refund_reason_type']
WHERE r.source_table = 'order_refund_info'
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY r.seq DESC, o.seq DESC) = 1
