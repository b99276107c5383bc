-- uses: freight_rows, freight_codes
WITH reached AS (
    SELECT *, unnest(['ordered'] || CASE cells['status']
        WHEN '60999' THEN ['cancelled']
        WHEN '60020' THEN ['paid']
        WHEN '60030' THEN ['paid', 'picked_up']
        WHEN '60040' THEN ['paid', 'picked_up']
        WHEN '60050' THEN ['paid', 'picked_up', 'dispatched']
        WHEN '60060' THEN ['paid', 'picked_up', 'dispatched', 'transfer_finished']
        WHEN '60070' THEN ['paid', 'picked_up', 'dispatched', 'transfer_finished', 'delivered']
        WHEN '60080' THEN ['paid', 'picked_up', 'dispatched', 'transfer_finished', 'delivered', 'signed']
        ELSE [] END) AS milestone
    FROM freight_rows WHERE source_table = 'order_info'
)
SELECT c.id AS cargo_id, milestone, o.id AS order_id,
       if(milestone = 'ordered', c.create_time, o.update_time) AS event_time, (event_time + INTERVAL 8 HOUR)::DATE AS dt,
       (SELECT name FROM freight_codes WHERE code = c.cells['cargo_type']) AS cargo_type_name,
       (SELECT name FROM freight_codes WHERE code = o.cells['status']) AS status_name,
       (SELECT name FROM freight_codes WHERE code = o.cells['collect_type']) AS collect_type_name,
       left(o.cells['sender_name'], 1) || '*' AS sender_name, left(o.cells['receiver_name'], 1) || '*' AS receiver_name,
       TRY_CAST(c.cells['weight'] AS DECIMAL(16, 2)) AS weight, TRY_CAST(o.cells['amount'] AS DECIMAL(16, 2)) AS amount
FROM freight_rows c JOIN reached o ON o.id = c.cells['order_id']
WHERE c.source_table = 'order_cargo'
