-- uses: retail_coupon_uses, retail_promotion_rules
SELECT dt, coupon_id, name AS coupon_name, type_name AS coupon_type_name, count(*) AS used_count,
       count(DISTINCT user_id) AS user_count
FROM retail_coupon_uses LEFT JOIN retail_promotion_rules p ON kind = 'coupon' AND p.id = coupon_id
GROUP BY ALL
