SELECT (row_number() OVER (ORDER BY total_visitors DESC, traffic_source))::INTEGER AS rk, *
FROM (
    SELECT traffic_source, coalesce(sum(visitor_num), 0)::BIGINT AS total_visitors,
           avg(TRY_CAST(regexp_extract(pay_conversion_rate, '[0-9]+(\.[0-9]+)?') AS DOUBLE)) AS avg_conversion_rate
    FROM (
        SELECT unnest(traffic, recursive := true) FROM product_daily
        WHERE stat_time BETWEEN DATE '2025-04-08' - 29 AND DATE '2025-04-08'
    )
    WHERE traffic_source IS NOT NULL GROUP BY ALL
)
QUALIFY rk <= 10
