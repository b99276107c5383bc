-- uses: freight_rows
SELECT id, event_kind, cells['order_id'] AS order_id, cells['org_id'] AS org_id,
       epoch_ms(TRY_CAST(cells[event_kind || '_time'] AS BIGINT)) AS event_time,
       (event_time + INTERVAL 8 HOUR)::DATE AS dt, cells[replace(event_kind, 'sort', 'sorter') || '_emp_id'] AS emp_id
FROM (SELECT *, unnest(['inbound', 'sort', 'outbound']) AS event_kind FROM freight_rows WHERE source_table = 'order_org_bound')
WHERE event_time IS NOT NULL
