-- uses: freight_rows, master_rows
SELECT x.id AS complex_id, x.cells['complex_name'] AS complex_name, a.cells['courier_emp_id'] AS courier_emp_id,
       p.id AS province_id, p.cells['name'] AS province_name, c.id AS city_id, c.cells['name'] AS city_name,
       x.cells['district_id'] AS district_id, x.cells['district_name'] AS district_name
FROM master_rows x
JOIN master_rows p ON p.source_table = 'base_region_info' AND p.id = x.cells['province_id']
JOIN master_rows c ON c.source_table = 'base_region_info' AND c.id = x.cells['city_id']
LEFT JOIN freight_rows a ON a.source_table = 'express_courier_complex' AND a.cells['complex_id'] = x.id
WHERE x.source_table = 'base_complex'
