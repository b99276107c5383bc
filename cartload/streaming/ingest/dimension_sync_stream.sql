-- uses: shop_log
WITH settings AS (
    FROM route_config WHERE route_kind = 'dim'
    QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY ts_ms DESC, config_id DESC) = 1 AND op <> 'd'
), survivors AS (
    SELECT source_table, sink_table, sink_columns, md5(cells[sink_row_key]) AS row_key, after_row
    FROM shop_log l JOIN settings s USING (source_table)
    WHERE l.ts_ms >= s.ts_ms AND row_key IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY source_table, row_key) AND l.op <> 'd'
)
SELECT source_table, sink_table, row_key, column_name, after_row[column_name] AS cell_value
FROM (SELECT *, unnest(map_keys(after_row)) AS column_name FROM survivors)
WHERE list_contains(string_split(sink_columns, ','), column_name)
