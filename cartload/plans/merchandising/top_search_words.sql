SELECT (row_number() OVER (ORDER BY total_visitors DESC, search_word))::INTEGER AS rk, *
FROM (
    SELECT search_word, coalesce(sum(visitor_num), 0)::BIGINT AS total_visitors
    FROM (
        SELECT unnest(searches, recursive := true) FROM product_daily
        WHERE stat_time BETWEEN DATE '2025-04-08' - 29 AND DATE '2025-04-08'
    )
    WHERE search_word IS NOT NULL GROUP BY ALL
)
QUALIFY rk <= 10
