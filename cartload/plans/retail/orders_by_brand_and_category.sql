-- uses: retail_fact_load, sku_catalogue, run_day_spans
WITH lines AS (
    FROM retail_fact_load LEFT JOIN sku_catalogue USING (sku_id) JOIN run_day_spans ON date_id BETWEEN first_day AND last_day
)
SELECT 'brand' AS grouped_by, recent_days, tm_id AS group_id, tm_name AS group_name, NULL AS category2_name,
       NULL AS category1_name, count(*) AS order_count, count(DISTINCT user_id) AS order_user_count
FROM lines GROUP BY recent_days, tm_id, tm_name
UNION ALL
SELECT 'category', recent_days, category3_id, category3_name, category2_name, category1_name, count(*), count(DISTINCT user_id)
FROM lines GROUP BY ALL
