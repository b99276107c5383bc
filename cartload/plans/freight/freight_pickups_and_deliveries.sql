-- uses: order_transitions, depot_regions, run_day_spans
SELECT milestone, recent_days, org_id, org_name, parent_name AS city_name, grandparent_name AS province_name,
       count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(16, 2) AS order_amount
FROM order_transitions
JOIN run_day_spans ON dt BETWEEN first_day AND last_day
LEFT JOIN depot_regions ON region_id = cells['sender_district_id']
WHERE milestone IN ('picked_up', 'delivered')
GROUP BY ALL
