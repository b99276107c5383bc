-- uses: shop_log
SELECT source_table AS table_name, id || '_' || ts_ms AS audit_id,
       CASE l.op WHEN 'r' THEN 'READ' WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' ELSE 'DELETE' END AS op,
       source_db AS db_name, ts_ms,
       '{' || array_to_string([k || '=' || coalesce(before_row[k], 'null') FOR k IN list_sort(map_keys(before_row))], ', ') || '}' AS log_before,
       '{' || array_to_string([k || '=' || coalesce(after_row[k], 'null') FOR k IN list_sort(map_keys(after_row))], ', ') || '}' AS log_after
FROM shop_log l
QUALIFY change_id = max(change_id) OVER (PARTITION BY table_name, audit_id)
