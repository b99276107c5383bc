-- uses: shop_log
WITH steps AS (
    SELECT source_table, seq, ts_ms, is_snapshot, count(*) FILTER (is_snapshot) OVER (PARTITION BY source_table) AS snapshot_rows,
           lead(ts_ms) OVER in_order AS next_ms,
           CASE WHEN next_ms - ts_ms < 15000 THEN if(lead(is_snapshot) OVER in_order, 'snapshot', 'live') ELSE 'idle' END AS reason
    FROM (SELECT *, op = 'r' OR coalesce(source_snapshot = 'true', false) AS is_snapshot FROM shop_log)
    WINDOW in_order AS (PARTITION BY source_table ORDER BY seq)
)
SELECT source_table, snapshot_rows, if(reason = 'live', next_ms, ts_ms + 15000) AS completed_ms, reason
FROM steps WHERE is_snapshot AND reason <> 'snapshot'
QUALIFY seq = min(seq) OVER (PARTITION BY source_table)
