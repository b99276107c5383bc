-- Each depot with its region and the two regions above it.
-- uses: master_rows
SELECT o.id AS org_id, o.cells['org_name'] AS org_name, coalesce(o.cells['org_level'] = '1', false) AS is_hub,
       o.cells['region_id'] AS region_id, r.cells['name'] AS region_name, r.cells['parent_id'] AS parent_id,
       p.cells['name'] AS parent_name, g.cells['name'] AS grandparent_name
FROM master_rows o
LEFT JOIN master_rows r ON r.source_table = 'base_region_info' AND r.id = o.cells['region_id']
LEFT JOIN master_rows p ON p.source_table = 'base_region_info' AND p.id = r.cells['parent_id']
LEFT JOIN master_rows g ON g.source_table = 'base_region_info' AND g.id = p.cells['parent_id']
WHERE o.source_table = 'base_organ'
