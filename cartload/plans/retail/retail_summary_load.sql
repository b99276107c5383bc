-- uses: retail_user_sku_daily_orders
SELECT user_id, sku_id, tm_id, category3_id,
       sum(if(dt >= DATE '2025-04-02', COLUMNS('^order_.*'), 0))::BIGINT AS "\0_7d",
       sum(if(dt >= DATE '2025-04-02', COLUMNS('.*_amount$'), 0))::DECIMAL(16, 2) AS "\0_7d",
       sum(COLUMNS('^order_.*'))::BIGINT AS "\0_30d",
       sum(COLUMNS('.*_amount$'))::DECIMAL(16, 2) AS "\0_30d"
FROM retail_user_sku_daily_orders
WHERE dt BETWEEN DATE '2025-04-08' - 29 AND DATE '2025-04-08'
GROUP BY ALL
