-- Each well-formed change of the carrier's feed once. `is_version` is false for hard and soft deletes.
SELECT *, row_number() OVER (ORDER BY ts_ms, change_id) AS seq,
       op <> 'd' AND coalesce(cells['is_deleted'] = '0', false) AS is_version,
       (epoch_ms(ts_ms) + INTERVAL 8 HOUR)::DATE AS capture_day,
       try_strptime(cells['create_time'], '%Y-%m-%dT%H:%M:%SZ') AS create_time,
       try_strptime(cells['update_time'], '%Y-%m-%dT%H:%M:%SZ') AS update_time,
       (create_time + INTERVAL 8 HOUR)::DATE AS create_day,
       (update_time + INTERVAL 8 HOUR)::DATE AS update_day
FROM (
    SELECT DISTINCT ON (change_id) *, CASE op WHEN 'd' THEN before_row ELSE after_row END AS cells, cells['id'] AS id
    FROM freight_changes
)
WHERE op IN ('r', 'c', 'u', 'd') AND source_table IS NOT NULL AND ts_ms IS NOT NULL AND id IS NOT NULL
