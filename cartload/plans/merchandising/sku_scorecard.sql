-- uses: shop_rows, retail_fact_load
WITH sales AS (
    SELECT sku_id, sum(sku_num) AS sold, sum(original_amount) AS earned, count(DISTINCT user_id) AS buyers,
           count(*) FILTER (o.create_day - u.create_day <= 30) AS early_lines
    FROM retail_fact_load
    LEFT JOIN shop_rows o ON o.source_table = 'order_info' AND o.id = order_id
    LEFT JOIN shop_rows u ON u.source_table = 'user_info' AND u.id = user_id
    GROUP BY sku_id
), others AS (
    SELECT cells['sku_id'] AS sku_id,
           count(DISTINCT cells['user_id']) FILTER (source_table = 'cart_info') AS carting,
           count(DISTINCT cells['user_id']) FILTER (source_table = 'favor_info') AS favoring,
           count(*) FILTER (source_table = 'comment_info') AS comments,
           count(*) FILTER (source_table = 'comment_info' AND cells['appraise'] = '1201') AS good_comments,
           sum(TRY_CAST(cells['refund_num'] AS BIGINT)) FILTER (source_table = 'order_refund_info') AS refunded
    FROM shop_rows GROUP BY ALL
)
SELECT sku_id, coalesce(carting, 0) AS cart_users, coalesce(favoring, 0) AS favor_users,
       coalesce(sold, 0)::BIGINT AS units, coalesce(earned, 0)::DECIMAL(16, 2) AS revenue,
       early_lines / nullif(buyers, 0) AS new_user_ratio, good_comments / nullif(comments, 0) AS good_comment_rate,
       coalesce(refunded, 0) / nullif(units, 0) AS refund_rate
FROM sku_info LEFT JOIN sales USING (sku_id) LEFT JOIN others USING (sku_id)
