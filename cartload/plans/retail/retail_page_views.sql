-- uses: log_views
SELECT log_id, ts, dt, uid AS user_id, sid AS session_id, is_new, ch AS channel, ar AS province_id, vc AS version_code,
       mid AS mid_id, ba AS brand, md AS model, os AS operate_system, page_id, last_page_id, item, item_type, during_time
FROM log_views
