-- Customer-service offers and whether they run on the default day.
-- uses: shop_rows
SELECT id AS activity_id, cells['activity_name'] AS activity_name,
       CASE WHEN DATE '2025-04-08' BETWEEN (epoch_ms(TRY_CAST(cells['start_time'] AS BIGINT)) + INTERVAL 8 HOUR)::DATE
                                       AND (epoch_ms(TRY_CAST(cells['end_time'] AS BIGINT)) + INTERVAL 8 HOUR)::DATE
            THEN 'running' ELSE 'ended' END AS activity_status
FROM shop_rows WHERE source_table = 'activity_info' AND cells['activity_type'] = '3104'
