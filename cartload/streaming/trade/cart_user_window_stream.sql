-- uses: cart_add_stream
SELECT opens::VARCHAR AS stt, (opens + INTERVAL 5 SECOND)::VARCHAR AS edt, opens::DATE AS cur_date, count(*) AS cart_add_users
FROM (
    SELECT epoch_ms(min(ts_ms) // 5000 * 5000) + INTERVAL 8 HOUR AS opens
    FROM cart_add_stream WHERE user_id IS NOT NULL GROUP BY user_id, (epoch_ms(ts_ms) + INTERVAL 8 HOUR)::DATE
)
GROUP BY opens
