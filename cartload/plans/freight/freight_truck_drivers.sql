-- uses: freight_rows, master_rows, depot_regions
SELECT d.id, d.cells['emp_id'] AS emp_id, org_id, org_name, t.id AS team_id, t.cells['name'] AS team_name,
       d.cells['license_type'] AS license_type, d.cells['license_no'] AS license_no
FROM freight_rows d
JOIN depot_regions ON org_id = d.cells['org_id']
JOIN master_rows t ON t.source_table = 'truck_team' AND t.id = d.cells['team_id']
WHERE d.source_table = 'truck_driver'
