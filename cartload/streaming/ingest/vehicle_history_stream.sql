SELECT DISTINCT message_id, vehicleno, fix.date_time, fix.lon, fix.lat, fix.altitude, fix.direction, fix.vec1, fix.vec2,
       fix.vec3, fix.msg_id, fix.encrypt_flag,
       CASE WHEN fix IS NULL THEN NULL
            WHEN strftime(try_strptime(fix.date_time, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = fix.date_time
            THEN epoch_ms(try_strptime(fix.date_time, '%Y%m%d%H%M%S') - INTERVAL 8 HOUR) ELSE 0 END AS ts,
       CASE WHEN registration IS NOT NULL THEN '99991231' WHEN fix IS NULL THEN NULL
            WHEN length(fix.date_time) >= 8 THEN left(fix.date_time, 8) ELSE '' END AS ds
FROM vehicle_messages WHERE op = 'r'
