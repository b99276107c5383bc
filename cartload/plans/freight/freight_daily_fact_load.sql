-- uses: order_transitions, freight_rows, freight_codes
SELECT c.id AS cargo_id, milestone, order_id, event_time, dt,
       (SELECT name FROM freight_codes WHERE code = c.cells['cargo_type']) AS cargo_type_name,
       (SELECT name FROM freight_codes WHERE code = o.cells['payment_type']) AS payment_type_name,
       left(o.cells['sender_name'], 1) || '*' AS sender_name, amount
FROM freight_rows c JOIN order_transitions o ON order_id = c.cells['order_id']
WHERE c.source_table = 'order_cargo'
