-- uses: retail_favors, sku_catalogue
SELECT dt, tm_id, tm_name, sku_id, sku_name, favor_count,
       (rank() OVER (PARTITION BY dt, tm_id ORDER BY favor_count DESC))::INTEGER AS rk
FROM (SELECT dt, sku_id, count(*) AS favor_count FROM retail_favors WHERE sku_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL)
LEFT JOIN sku_catalogue USING (sku_id)
QUALIFY rk <= 3
