-- uses: shop_log
SELECT source_table AS topic, id, op = 'd' AS is_tombstone,
       if(op = 'd', NULL, change_id) AS change_id, if(op = 'd', NULL, ts_ms) AS ts_ms,
       if(op = 'd', NULL, list_sort([{'name': cell.key, 'value': cell.value} FOR cell IN map_entries(after_row)])) AS cells
FROM shop_log
QUALIFY seq = max(seq) OVER (PARTITION BY source_table, id)
