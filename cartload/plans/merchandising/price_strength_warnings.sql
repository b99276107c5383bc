SELECT DISTINCT * EXCLUDE (traffic, searches)
FROM product_daily WHERE stat_time = DATE '2025-04-08' AND 'Y' IN (price_strength_warning, product_strength_warning)
