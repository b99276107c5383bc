-- uses: retail_fact_load, master_rows
SELECT date_id AS dt, province_id, p.cells['name'] AS province_name, p.cells['area_code'] AS area_code,
       p.cells['iso_code'] AS iso_code, r.cells['region_name'] AS region_name, count(DISTINCT order_id) AS order_count,
       coalesce(sum(COLUMNS('_amount$')), 0)::DECIMAL(16, 2)
FROM retail_fact_load
LEFT JOIN master_rows p ON p.source_table = 'base_province' AND p.id = province_id
LEFT JOIN master_rows r ON r.source_table = 'base_region' AND r.id = p.cells['region_id']
WHERE date_id IS NOT NULL
GROUP BY ALL
