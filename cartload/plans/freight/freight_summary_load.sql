-- uses: freight_rows, master_rows, freight_codes, depot_regions, run_day_spans
WITH entries AS (
    SELECT DISTINCT o.id, c.cells['cargo_type'] AS cargo_type, c.create_day, o.cells['sender_city_id'] AS city_id,
           o.cells['sender_district_id'] AS district_id, TRY_CAST(o.cells['amount'] AS DECIMAL(16, 2)) AS amount
    FROM freight_rows c JOIN freight_rows o ON o.source_table = 'order_info' AND o.id = c.cells['order_id']
    WHERE c.source_table = 'order_cargo'
)
SELECT recent_days, org_id, org_name, city_id, city.cells['name'] AS city_name, cargo_type, kind.name AS cargo_type_name,
       count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(16, 2) AS order_amount
FROM entries
JOIN run_day_spans ON create_day BETWEEN first_day AND last_day
LEFT JOIN depot_regions ON region_id = district_id
LEFT JOIN master_rows city ON city.source_table = 'base_region_info' AND city.id = city_id
LEFT JOIN freight_codes kind ON kind.code = cargo_type
GROUP BY ALL
