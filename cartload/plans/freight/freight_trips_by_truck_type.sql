-- uses: ended_trips, freight_dimension_load
SELECT t.dt, cells['start_org_id'] AS org_id, model_type, model_type_name, count(*) AS trip_count,
       coalesce(sum(actual_distance), 0)::DECIMAL(16, 2) AS distance, coalesce(sum(finish_dur_sec), 0)::BIGINT AS duration_sec
FROM ended_trips t LEFT JOIN freight_dimension_load ON truck_id = cells['truck_id']
GROUP BY ALL
