-- uses: repaired_lines
SELECT opens::VARCHAR AS stt, (opens + INTERVAL 10 SECOND)::VARCHAR AS edt, opens::DATE AS cur_date, vc, ch, ar, is_new,
       count(*) FILTER (place = 1) AS uv_ct, count(*) FILTER (last_page_id IS NULL OR last_page_id = '') AS sv_ct,
       count(*) AS pv_ct, coalesce(sum(during_time), 0)::BIGINT AS dur_sum
FROM (
    SELECT *, epoch_ms(ts // 10000 * 10000) + INTERVAL 8 HOUR AS opens,
           row_number() OVER (PARTITION BY mid, dt ORDER BY ts, log_id) AS place
    FROM repaired_lines WHERE is_view
)
GROUP BY ALL
