-- uses: log_views
SELECT opens::VARCHAR AS stt, (opens + INTERVAL 5 SECOND)::VARCHAR AS edt, opens::DATE AS cur_date,
       count(*) FILTER (page_id = 'home') AS home_uv_ct, count(*) FILTER (page_id = 'good_detail') AS good_detail_uv_ct
FROM (
    SELECT page_id, epoch_ms(min(ts) // 5000 * 5000) + INTERVAL 8 HOUR AS opens
    FROM log_views WHERE page_id IN ('home', 'good_detail') GROUP BY mid, page_id, dt
)
GROUP BY opens
