-- uses: shop_rows, log_lines
SELECT u.id AS user_id, create_day AS date_id, create_time, ch AS channel, ar AS province_id, vc AS version_code,
       mid AS mid_id, ba AS brand, md AS model, os AS operate_system
FROM shop_rows u LEFT JOIN log_lines l ON l.uid = u.id
WHERE source_table = 'user_info'
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY ts, log_id) = 1
