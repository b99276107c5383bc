-- uses: freight_rows, master_rows, freight_codes
SELECT s.id, l.id AS line_id, l.cells['name'] AS line_name, code AS line_type, name AS line_type_name,
       l.cells['start_org_id'] AS start_org_id, l.cells['end_org_id'] AS end_org_id,
       TRY_CAST(l.cells['distance'] AS DECIMAL(16, 2)) AS distance, TRY_CAST(l.cells['cost'] AS DECIMAL(16, 2)) AS cost,
       TRY_CAST(l.cells['estimated_time'] AS INTEGER) AS estimated_time, s.cells['start_time'] AS start_time,
       s.cells['driver1_emp_id'] AS driver1_emp_id, s.cells['driver2_emp_id'] AS driver2_emp_id,
       s.cells['truck_id'] AS truck_id
FROM freight_rows s
JOIN master_rows l ON l.source_table = 'line_base_info' AND l.id = s.cells['line_id']
JOIN freight_codes ON code = l.cells['transport_line_type_id']
WHERE s.source_table = 'line_base_shift'
