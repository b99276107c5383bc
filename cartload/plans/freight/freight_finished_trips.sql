-- uses: ended_trips
SELECT id, dt, cells['shift_id'] AS shift_id, cells['start_org_id'] AS start_org_id, cells['end_org_id'] AS end_org_id,
       cells['truck_id'] AS truck_id, md5(cells['truck_no']) AS truck_no,
       left(cells['driver1_name'], 1) || '*' AS driver1_name, left(cells['driver2_name'], 1) || '*' AS driver2_name,
       order_num, actual_start_time, actual_end_time, estimate_end_time, actual_distance, finish_dur_sec
FROM ended_trips
