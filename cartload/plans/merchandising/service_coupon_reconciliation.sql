-- uses: service_offers, sent_coupons
SELECT activity_id, count(*) FILTER (days_since_send BETWEEN 0 AND 30) AS layered_send_count,
       count(coupon_use_id) AS total_send_count, count(DISTINCT paid_order_id) AS total_pay_count,
       layered_send_count = total_send_count AS is_consistent, total_pay_count > total_send_count AS pay_over_send
FROM service_offers LEFT JOIN sent_coupons USING (activity_id)
GROUP BY activity_id
