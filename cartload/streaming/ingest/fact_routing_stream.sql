-- uses: shop_versions
WITH routed AS (
    SELECT change_id, v.ts_ms, after_row, sink_table, sink_columns, c.op AS setting_op
    FROM shop_versions v JOIN route_config c ON route_kind = 'fact' AND c.source_table = v.source_table AND c.ts_ms <= v.ts_ms
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY c.ts_ms DESC, config_id DESC) = 1 AND setting_op <> 'd'
)
SELECT change_id, sink_table, column_name, after_row[column_name] AS cell_value
FROM (SELECT *, unnest(map_keys(after_row)) AS column_name FROM routed)
WHERE column_name <> 'ts' AND list_contains(string_split(sink_columns, ','), column_name)
UNION ALL
SELECT change_id, sink_table, 'ts', ts_ms::VARCHAR FROM routed
