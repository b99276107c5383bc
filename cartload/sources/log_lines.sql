-- Valid lines of the behaviour log, flattened.
SELECT log_id, log_line, line, (line ->> 'ts')::BIGINT AS ts, (epoch_ms(ts) + INTERVAL 8 HOUR)::DATE AS dt,
       json_type(line, '$.start') IS DISTINCT FROM 'OBJECT' AS is_view,
       line ->> '$.common.mid' AS mid, line ->> '$.common.uid' AS uid, line ->> '$.common.sid' AS sid,
       line ->> '$.common.vc' AS vc, line ->> '$.common.ch' AS ch, line ->> '$.common.ar' AS ar,
       line ->> '$.common.is_new' AS is_new, line ->> '$.common.os' AS os, line ->> '$.common.md' AS md,
       line ->> '$.common.ba' AS ba, line ->> '$.page.page_id' AS page_id,
       line ->> '$.page.last_page_id' AS last_page_id, line ->> '$.page.item' AS item,
       line ->> '$.page.item_type' AS item_type,
       CASE WHEN json_type(line, '$.page.during_time') LIKE '%BIGINT'
            THEN (line ->> '$.page.during_time')::BIGINT END AS during_time
FROM (SELECT log_id, log_line, TRY_CAST(log_line AS JSON) AS line FROM app_log)
WHERE (line ->> '$.common.mid') <> '' AND regexp_full_match((line -> 'ts')::VARCHAR, '[1-9][0-9]{12}')
