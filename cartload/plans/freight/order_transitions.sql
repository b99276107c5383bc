-- The first change that marks each milestone of each order that has cargo.
-- uses: freight_log, freight_rows
SELECT id AS order_id, cells, TRY_CAST(cells['amount'] AS DECIMAL(16, 2)) AS amount,
       CASE WHEN op = 'c' THEN 'ordered'
            WHEN before_row['status'] <> '60999' AND cells['status'] = '60999' THEN 'cancelled'
            ELSE CASE before_row['status'] || '>' || cells['status']
                 WHEN '60010>60020' THEN 'paid' WHEN '60020>60030' THEN 'picked_up'
                 WHEN '60040>60050' THEN 'dispatched' WHEN '60050>60060' THEN 'transfer_finished'
                 WHEN '60060>60070' THEN 'delivered' WHEN '60070>60080' THEN 'signed' END END AS milestone,
       if(op = 'c', create_time, update_time) AS event_time, (event_time + INTERVAL 8 HOUR)::DATE AS dt
FROM freight_log
WHERE source_table = 'order_info' AND is_version AND op IN ('c', 'u') AND milestone IS NOT NULL
  AND id IN (SELECT cells['order_id'] FROM freight_rows WHERE source_table = 'order_cargo')
QUALIFY seq = min(seq) OVER (PARTITION BY id, milestone)
