-- Every SKU with its brand and category chain.
-- uses: master_rows
SELECT s.*, tm.cells['tm_name'] AS tm_name, c3.cells['name'] AS category3_name,
       c2.id AS category2_id, c2.cells['name'] AS category2_name,
       c1.id AS category1_id, c1.cells['name'] AS category1_name
FROM sku_info s
LEFT JOIN master_rows tm ON tm.source_table = 'base_trademark' AND tm.id = s.tm_id
LEFT JOIN master_rows c3 ON c3.source_table = 'base_category3' AND c3.id = s.category3_id
LEFT JOIN master_rows c2 ON c2.source_table = 'base_category2' AND c2.id = c3.cells['category2_id']
LEFT JOIN master_rows c1 ON c1.source_table = 'base_category1' AND c1.id = c2.cells['category1_id']
