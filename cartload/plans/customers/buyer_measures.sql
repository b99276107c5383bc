-- Recency, frequency and spend per buyer.
-- uses: shop_rows, paid_order_ids
SELECT cells['user_id'] AS user_id, (max(max(create_day)) OVER () + 1 - max(create_day))::INTEGER AS recency,
       count(*) AS frequency, coalesce(sum(TRY_CAST(cells['total_amount'] AS DECIMAL(16, 2))), 0)::DECIMAL(16, 2) AS monetary
FROM shop_rows JOIN paid_order_ids ON order_id = id
WHERE source_table = 'order_info' AND user_id IS NOT NULL AND create_day IS NOT NULL
GROUP BY user_id
