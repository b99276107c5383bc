-- uses: retail_trade_flow
SELECT payment_date AS dt, count(*) AS paid_orders,
       (sum(floor(epoch(payment_time))::BIGINT - floor(epoch(order_time))::BIGINT) // count(*))::BIGINT AS avg_seconds
FROM retail_trade_flow WHERE order_time IS NOT NULL AND payment_time IS NOT NULL
GROUP BY ALL
