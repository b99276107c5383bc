-- uses: repaired_lines
WITH details AS (
    SELECT log_id, 'err' AS topic, [line ->> '$.err.error_code'] AS found FROM repaired_lines WHERE json_type(line, '$.err') = 'OBJECT'
    UNION ALL SELECT log_id, 'start', [line ->> '$.start.entry'] FROM repaired_lines WHERE NOT is_view
    UNION ALL SELECT log_id, 'page', [page_id] FROM repaired_lines WHERE is_view
    UNION ALL SELECT log_id, 'display', [shown ->> 'item' FOR shown IN json_extract(line, '$.displays[*]')] FROM repaired_lines WHERE is_view
    UNION ALL SELECT log_id, 'action', [done ->> 'action_id' FOR done IN json_extract(line, '$.actions[*]')] FROM repaired_lines WHERE is_view
)
SELECT log_id, topic, (generate_subscripts(found, 1) - 1)::INTEGER AS pos, mid, ts, is_new, unnest(found) AS detail
FROM details JOIN repaired_lines USING (log_id)
UNION ALL
SELECT log_id, 'dirty', 0, NULL, NULL, NULL, log_line FROM app_log ANTI JOIN repaired_lines USING (log_id) WHERE log_line IS NOT NULL
