-- uses: retail_fact_load, order_payments, master_rows
SELECT l.id, order_id, p.user_id, sku_id, province_id, payment_type, t.cells['dic_name'] AS payment_type_name,
       callback_day AS date_id, callback_time, sku_num, original_amount, activity_amount, coupon_amount,
       total_amount AS payment_amount
FROM retail_fact_load l
JOIN order_payments p USING (order_id)
LEFT JOIN master_rows t ON t.source_table = 'base_dic' AND t.id = payment_type AND t.cells['parent_code'] = '11'
