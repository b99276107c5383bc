-- uses: freight_log, freight_rows
WITH at_cut_off AS (
    SELECT * FROM freight_log WHERE capture_day <= '2025-04-06'
    QUALIFY seq = max(seq) OVER (PARTITION BY source_table, id) AND is_version
),
route(origin, code, milestone) AS (
    VALUES ('60010', '60020', 'paid'), ('60020', '60030', 'picked_up'), ('60040', '60050', 'dispatched'),
           ('60050', '60060', 'transfer_finished'), ('60060', '60070', 'delivered'), ('60070', '60080', 'signed'),
           (NULL, '60999', 'cancelled'), (NULL, NULL, 'ordered')
),
implied AS (
    SELECT c.id AS cargo_id, milestone, o.id AS order_id, o.cells['amount'] AS amount,
           if(milestone = 'ordered', c.create_day, o.update_day) AS dt
    FROM at_cut_off c JOIN at_cut_off o ON o.id = c.cells['order_id'], route
    WHERE c.source_table = 'order_cargo' AND o.source_table = 'order_info'
      AND (milestone = 'ordered' OR code = o.cells['status']
           OR (regexp_full_match(o.cells['status'], '600[2-8]0') AND code < o.cells['status']))
),
steps AS (
    SELECT id AS order_id, milestone, cells['amount'] AS amount, if(op = 'c', create_day, update_day) AS dt
    FROM freight_log, route
    WHERE source_table = 'order_info' AND is_version AND capture_day > '2025-04-06'
      AND if(op = 'c', milestone = 'ordered', op = 'u' AND code = cells['status']
             AND if(origin IS NULL, before_row['status'] <> code, before_row['status'] = origin))
    QUALIFY seq = min(seq) OVER (PARTITION BY id, milestone)
),
observed AS (
    SELECT c.id AS cargo_id, steps.* FROM freight_rows c JOIN steps ON order_id = c.cells['order_id']
    WHERE c.source_table = 'order_cargo'
),
orders AS (
    SELECT milestone, dt, order_id, count(is_first) AS first_rows, count(*) - first_rows AS later_rows,
           max(TRY_CAST(amount AS DECIMAL(16, 2))) AS greatest_amount
    FROM (SELECT *, true AS is_first FROM implied UNION ALL BY NAME FROM observed ANTI JOIN implied USING (cargo_id, milestone))
    GROUP BY milestone, dt, order_id
)
SELECT milestone, dt, sum(first_rows)::BIGINT AS first_load_rows, sum(later_rows)::BIGINT AS daily_rows,
       count(*) AS order_count, coalesce(sum(greatest_amount), 0)::DECIMAL(16, 2) AS order_amount
FROM orders
GROUP BY ALL
