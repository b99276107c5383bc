-- uses: period_days, log_views, retail_fact_load, retail_cart_adds, retail_favors
SELECT *, (sum(order_amount) OVER (ORDER BY dt))::DECIMAL(16, 2) AS order_amount_to_date
FROM (
    SELECT d.dt,
           (SELECT count(*) FROM log_views v WHERE v.dt = d.dt) AS page_views,
           (SELECT count(*) FROM retail_fact_load WHERE date_id = d.dt) AS order_lines,
           (SELECT count(DISTINCT order_id) FROM retail_fact_load WHERE date_id = d.dt) AS order_count,
           (SELECT coalesce(sum(total_amount), 0) FROM retail_fact_load WHERE date_id = d.dt)::DECIMAL(16, 2) AS order_amount,
           (SELECT count(*) FROM retail_cart_adds c WHERE c.dt = d.dt) AS cart_adds,
           (SELECT count(*) FROM retail_favors f WHERE f.dt = d.dt) AS favor_adds
    FROM period_days d
)
