-- uses: freight_rows, freight_codes, depot_regions
SELECT id, cells['emp_id'] AS emp_id, org_id, org_name, md5(cells['working_phone']) AS working_phone,
       code AS express_type, name AS express_type_name
FROM freight_rows JOIN depot_regions ON org_id = cells['org_id'] JOIN freight_codes ON code = cells['express_type']
WHERE source_table = 'express_courier'
