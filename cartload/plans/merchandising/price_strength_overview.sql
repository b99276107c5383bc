SELECT stat_time, price_strength_star, count(DISTINCT product_id) AS product_count,
       count(DISTINCT product_id) FILTER (price_strength_warning = 'Y') AS price_warned,
       count(DISTINCT product_id) FILTER (product_strength_warning = 'Y') AS product_warned,
       count(DISTINCT product_id) FILTER ('Y' IN (price_strength_warning, product_strength_warning)) AS warned
FROM product_daily WHERE stat_time IS NOT NULL
GROUP BY ALL
