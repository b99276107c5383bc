-- uses: shop_rows, paid_order_ids
WITH lines AS (
    SELECT spu_id AS product_id, sku_id, price, order_id, o.cells['user_id'] AS user_id, o.cells['channel'] AS channel,
           TRY_CAST(l.cells['split_total_amount'] AS DECIMAL(16, 2)) AS amount,
           count(*) OVER (PARTITION BY sku_id) AS sku_lines, count(*) OVER (PARTITION BY spu_id, channel) AS line_count
    FROM shop_rows l
    JOIN paid_order_ids ON order_id = l.cells['order_id']
    JOIN shop_rows o ON o.source_table = 'order_info' AND o.id = order_id
    JOIN sku_info ON sku_id = l.cells['sku_id']
    WHERE l.source_table = 'order_detail' AND spu_id IS NOT NULL
)
SELECT product_id, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyer_count,
       coalesce(sum(amount), 0)::DECIMAL(16, 2) AS total_sales,
       coalesce(list_sort(list(DISTINCT struct_pack(channel, line_count)) FILTER (channel IS NOT NULL)), []) AS channels,
       first(sku_id ORDER BY sku_lines DESC, sku_id) AS hot_sku, avg(price) AS avg_price,
       TRY_CAST(p.cells['price_force_star'] AS INTEGER) AS price_force_star, p.cells['title_root'] AS title_root,
       TRY_CAST(p.cells['root_uv'] AS BIGINT) AS root_uv
FROM lines LEFT JOIN shop_rows p ON p.source_table = 'spu_info' AND p.id = product_id
GROUP BY ALL
