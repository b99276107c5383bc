-- A revenue reaches the interpolated 80th percentile exactly when it reaches the next value at or above that spot.
-- uses: graded_products
WITH ratios AS (
    SELECT product_id, data_date, category, grade, total_amount,
           price::DOUBLE / nullif(sales_volume, 0) AS price_sales_ratio,
           visit_count / nullif(sales_volume, 0) AS visit_sales_ratio
    FROM graded_products WHERE product_id IS NOT NULL
), revenue AS (
    SELECT list(total_amount ORDER BY total_amount)[ceil(0.8 * (count(*) - 1))::BIGINT + 1] AS threshold
    FROM ratios WHERE total_amount IS NOT NULL
)
SELECT *, CASE WHEN grade = 'A' AND total_amount >= (SELECT threshold FROM revenue) THEN 'core'
               WHEN grade = 'B' AND visit_sales_ratio < (SELECT avg(visit_sales_ratio) FROM ratios) THEN 'potential'
               ELSE 'ordinary' END AS value_tag
FROM ratios
