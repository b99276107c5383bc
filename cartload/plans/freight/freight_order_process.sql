-- uses: freight_log, freight_rows, freight_codes
WITH deciding AS (
    FROM freight_log WHERE source_table = 'order_info' AND is_version
    QUALIFY seq = coalesce(min(seq) FILTER (cells['status'] IN ('60080', '60999')) OVER (PARTITION BY id),
                           max(seq) OVER (PARTITION BY id))
)
SELECT c.id AS cargo_id, o.id AS order_id, o.cells['status'] AS status,
       (SELECT name FROM freight_codes WHERE code = o.cells['status']) AS status_name,
       o.cells['payment_type'] AS payment_type,
       (SELECT name FROM freight_codes WHERE code = o.cells['payment_type']) AS payment_type_name,
       TRY_CAST(o.cells['amount'] AS DECIMAL(16, 2)) AS amount, c.create_day AS start_date,
       if(status IN ('60080', '60999'), coalesce(o.update_day, o.capture_day), DATE '9999-12-31') AS end_date
FROM freight_rows c JOIN deciding o ON o.id = c.cells['order_id']
WHERE c.source_table = 'order_cargo'
