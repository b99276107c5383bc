-- Orders with at least one successful payment.
-- uses: shop_rows
SELECT DISTINCT cells['order_id'] AS order_id
FROM shop_rows WHERE source_table = 'payment_info' AND cells['payment_status'] = '1602'
