-- uses: service_offers, sent_coupons, shop_rows
WITH benefits AS (
    SELECT cells['activity_id'] AS activity_id, max(TRY_CAST(cells['benefit_amount'] AS DECIMAL(16, 2))) AS benefit
    FROM shop_rows WHERE source_table = 'activity_rule' GROUP BY ALL
)
SELECT activity_id, activity_name, activity_status,
       count(*) FILTER (days_since_send BETWEEN 0 AND 1) AS send_count_1d,
       count(*) FILTER (days_since_send BETWEEN 0 AND 7) AS send_count_7d,
       count(*) FILTER (days_since_send BETWEEN 0 AND 30) AS send_count_30d,
       (count(coupon_use_id) * coalesce(max(benefit), 0))::DECIMAL(16, 2) AS total_send_amount,
       count(*) FILTER (coupon_status = '2') AS verify_count, count(DISTINCT paid_order_id) AS pay_count
FROM service_offers LEFT JOIN sent_coupons USING (activity_id) LEFT JOIN benefits USING (activity_id)
GROUP BY ALL
