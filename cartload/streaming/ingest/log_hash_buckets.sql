SELECT CASE WHEN lower(device_key) = 'm00000000000' THEN '9001'
            ELSE lpad((('0x' || right(md5(device_key), 3))::INTEGER % 128)::VARCHAR, 4, '0') END AS bucket,
       count(*) AS row_count, count(DISTINCT device_key) AS key_count
FROM app_log GROUP BY ALL
