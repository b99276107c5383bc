-- uses: freight_rows, master_rows, freight_codes, depot_regions
SELECT t.id AS truck_id, md5(t.cells['truck_no']) AS truck_no, team.id AS team_id, team.cells['name'] AS team_name,
       org_id, org_name, m.cells['model_name'] AS model_name, m.cells['model_type'] AS model_type,
       kind.name AS model_type_name, make.name AS brand_name, t.cells['is_enabled'] AS is_enabled, DATE '2025-04-08' AS dt
FROM freight_rows t
JOIN master_rows team ON team.source_table = 'truck_team' AND team.id = t.cells['team_id']
JOIN depot_regions ON org_id = team.cells['org_id']
JOIN master_rows m ON m.source_table = 'truck_model' AND m.id = t.cells['truck_model_id']
JOIN freight_codes kind ON kind.code = m.cells['model_type']
JOIN freight_codes make ON make.code = m.cells['brand']
WHERE t.source_table = 'truck_info'
