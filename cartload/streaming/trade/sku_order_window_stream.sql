-- uses: confirmed_line_versions
SELECT opens::VARCHAR AS stt, (opens + INTERVAL 10 SECOND)::VARCHAR AS edt, opens::DATE AS cur_date, sku_id, spu_id, tm_id,
       category3_id, coalesce(sum(if(is_superseded, 0, COLUMNS('_amount$'))), 0)::DECIMAL(16, 2)
FROM (
    SELECT *, epoch_ms(ts_ms // 10000 * 10000) + INTERVAL 8 HOUR AS opens,
           lead(ts_ms) OVER (PARTITION BY id ORDER BY seq) - ts_ms <= 10000 AS is_superseded
    FROM confirmed_line_versions
)
LEFT JOIN sku_info USING (sku_id)
GROUP BY ALL
