-- The interest behind each leaf category name.
-- uses: master_rows
SELECT c3.cells['name'] AS search_item, min(d.cells['search_category']) AS interest
FROM master_rows c3
JOIN master_rows c2 ON c2.source_table = 'base_category2' AND c2.id = c3.cells['category2_id']
JOIN master_rows c1 ON c1.source_table = 'base_category1' AND c1.id = c2.cells['category1_id']
JOIN master_rows d ON d.source_table = 'category_compare_dic' AND d.cells['category_name'] = c1.cells['name']
WHERE c3.source_table = 'base_category3'
GROUP BY ALL
