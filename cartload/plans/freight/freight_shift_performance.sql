-- uses: ended_trips, depot_regions, run_day_spans
SELECT recent_days, cells['shift_id'] AS shift_id, cells['line_id'] AS line_id, cells['start_org_id'] AS org_id,
       cells['driver1_emp_id'] AS driver1_emp_id, cells['driver2_emp_id'] AS driver2_emp_id, cells['truck_id'] AS truck_id,
       if(is_hub, region_id, parent_id) AS city_id, count(*) AS trip_count,
       coalesce(sum(actual_distance), 0)::DECIMAL(16, 2) AS distance, coalesce(sum(finish_dur_sec), 0)::BIGINT AS duration_sec,
       coalesce(sum(order_num), 0)::BIGINT AS order_count, count(*) FILTER (actual_end_time > estimate_end_time) AS late_count
FROM ended_trips
JOIN run_day_spans ON recent_days IN (7, 30) AND dt BETWEEN first_day AND last_day
LEFT JOIN depot_regions d ON d.org_id = cells['start_org_id']
GROUP BY ALL
