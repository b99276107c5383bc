-- uses: retail_fact_load, sku_catalogue
SELECT DATE '2025-04-08' AS dt, tm_id, tm_name, count(*) AS buyers, count(*) FILTER (lines >= 2) AS repeat_buyers,
       ((200 * repeat_buyers + buyers) // (2 * buyers) * 0.01)::DECIMAL(16, 2) AS order_repeat_rate
FROM (
    SELECT tm_id, tm_name, user_id, count(*) AS lines
    FROM retail_fact_load LEFT JOIN sku_catalogue USING (sku_id)
    WHERE user_id IS NOT NULL AND date_id BETWEEN DATE '2025-04-08' - 29 AND DATE '2025-04-08'
    GROUP BY ALL
)
GROUP BY tm_id, tm_name
