-- The present rows of every shop table, with their creation time and its business day.
-- uses: shop_log
SELECT *, epoch_ms(TRY_CAST(cells['create_time'] AS BIGINT)) AS create_time,
       (create_time + INTERVAL 8 HOUR)::DATE AS create_day
FROM shop_log
QUALIFY seq = max(seq) OVER (PARTITION BY source_table, id) AND op <> 'd'
