-- uses: user_views
SELECT uid, (epoch_ms(ts // 120000 * 120000) + INTERVAL 8 HOUR)::VARCHAR AS stt, ts AS ts_ms, log_id, judge_os AS os,
       ch, md, ba, search_item
FROM user_views
QUALIFY row_number() OVER (PARTITION BY uid, stt ORDER BY ts DESC, log_id DESC) = 1
