-- uses: retail_logins
SELECT opens::VARCHAR AS stt, (opens + INTERVAL 1 SECOND)::VARCHAR AS edt, opens::DATE AS cur_date,
       count(*) AS uu_ct, count(*) FILTER (gap >= 8) AS back_ct
FROM (
    SELECT epoch_ms(min(ts) // 1000 * 1000) + INTERVAL 8 HOUR AS opens, dt - lag(dt) OVER (PARTITION BY user_id ORDER BY dt) AS gap
    FROM retail_logins GROUP BY user_id, dt
)
GROUP BY opens
