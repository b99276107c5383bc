-- Trips that have ended, with their times worked out.
-- uses: freight_rows, master_rows
SELECT t.id, t.cells, TRY_CAST(t.cells['order_num'] AS BIGINT) AS order_num,
       epoch_ms(TRY_CAST(t.cells['actual_start_time'] AS BIGINT)) AS actual_start_time,
       epoch_ms(TRY_CAST(t.cells['actual_end_time'] AS BIGINT)) AS actual_end_time,
       actual_start_time + to_minutes(TRY_CAST(l.cells['estimated_time'] AS INTEGER)) AS estimate_end_time,
       TRY_CAST(t.cells['actual_distance'] AS DECIMAL(16, 2)) AS actual_distance,
       (epoch_ms(actual_end_time) - epoch_ms(actual_start_time)) // 1000 AS finish_dur_sec,
       (actual_end_time + INTERVAL 8 HOUR)::DATE AS dt
FROM freight_rows t
LEFT JOIN freight_rows s ON s.source_table = 'line_base_shift' AND s.id = t.cells['shift_id']
LEFT JOIN master_rows l ON l.source_table = 'line_base_info' AND l.id = s.cells['line_id']
WHERE t.source_table = 'transport_task' AND actual_end_time IS NOT NULL
