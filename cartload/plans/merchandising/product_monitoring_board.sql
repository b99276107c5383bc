-- uses: log_views, shop_rows, retail_payment_lines
WITH events AS (
    SELECT 'visit' AS kind, dt, item AS sku_id, mid AS who, during_time FROM log_views
    WHERE page_id = 'good_detail' AND item_type = 'sku_id'
    UNION ALL BY NAME
    SELECT source_table AS kind, create_day AS dt, cells['sku_id'] AS sku_id, cells['user_id'] AS who,
           TRY_CAST(cells['sku_num'] AS BIGINT) AS quantity, TRY_CAST(cells['refund_amount'] AS DECIMAL(16, 2)) AS amount
    FROM shop_rows WHERE source_table IN ('favor_info', 'cart_info', 'order_refund_info')
    UNION ALL BY NAME
    SELECT 'order' AS kind, date_id AS dt, sku_id, user_id AS who, total_amount AS amount FROM retail_fact_load
    UNION ALL BY NAME
    SELECT 'payment' AS kind, date_id AS dt, sku_id, user_id AS who, payment_amount AS amount FROM retail_payment_lines
)
SELECT dt, spu_id AS product_id, count(*) FILTER (kind = 'visit') AS views,
       count(DISTINCT who) FILTER (kind = 'visit') AS visitors,
       count(DISTINCT who) FILTER (during_time >= 3000) AS engaged_visitors,
       count(DISTINCT who) FILTER (kind = 'favor_info') AS favor_users,
       count(DISTINCT who) FILTER (kind = 'cart_info') AS cart_users,
       coalesce(sum(quantity) FILTER (kind = 'cart_info'), 0)::BIGINT AS cart_quantity,
       count(DISTINCT who) FILTER (kind = 'order') AS order_users,
       coalesce(sum(amount) FILTER (kind = 'order'), 0)::DECIMAL(16, 2) AS order_amount,
       count(DISTINCT who) FILTER (kind = 'payment') AS pay_users,
       coalesce(sum(amount) FILTER (kind = 'payment'), 0)::DECIMAL(16, 2) AS pay_amount,
       coalesce(sum(amount) FILTER (kind = 'order_refund_info'), 0)::DECIMAL(16, 2) AS refund_amount
FROM events JOIN sku_info USING (sku_id)
WHERE dt IS NOT NULL AND spu_id IS NOT NULL
GROUP BY ALL
