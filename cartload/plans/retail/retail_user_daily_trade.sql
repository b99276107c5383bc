-- uses: retail_cart_adds, retail_fact_load, retail_payment_lines
SELECT user_id, dt,
       coalesce(COLUMNS('^(cart_add|order)_(count|num)$'), 0)::BIGINT,
       coalesce(COLUMNS('^(original|activity|coupon|total)_amount$'), 0)::DECIMAL(16, 2),
       coalesce(COLUMNS('^payment_(count|num)$'), 0)::BIGINT,
       coalesce(payment_amount, 0)::DECIMAL(16, 2) AS payment_amount
FROM (SELECT user_id, dt, count(*) AS cart_add_count, sum(sku_num) AS cart_add_num FROM retail_cart_adds GROUP BY ALL)
FULL JOIN (
    SELECT user_id, date_id AS dt, count(DISTINCT order_id) AS order_count, sum(sku_num) AS order_num,
           sum(COLUMNS('_amount$'))
    FROM retail_fact_load GROUP BY ALL
) USING (user_id, dt)
FULL JOIN (
    SELECT user_id, date_id AS dt, count(DISTINCT order_id) AS payment_count, sum(sku_num) AS payment_num,
           sum(payment_amount) AS payment_amount
    FROM retail_payment_lines GROUP BY ALL
) USING (user_id, dt)
WHERE user_id IS NOT NULL AND dt IS NOT NULL
