-- uses: period_days, log_views, retail_cart_adds, retail_fact_load, retail_payment_lines
SELECT d.dt,
       (SELECT count(DISTINCT (mid, ba, md, os)) FROM log_views v WHERE v.dt = d.dt AND page_id = 'home') AS home_count,
       (SELECT count(DISTINCT (mid, ba, md, os)) FROM log_views v WHERE v.dt = d.dt AND page_id = 'good_detail') AS good_detail_count,
       (SELECT count(DISTINCT user_id) FROM retail_cart_adds c WHERE c.dt = d.dt) AS cart_count,
       (SELECT count(DISTINCT user_id) FROM retail_fact_load WHERE date_id = d.dt) AS order_count,
       (SELECT count(DISTINCT user_id) FROM retail_payment_lines WHERE date_id = d.dt) AS payment_count
FROM period_days d
