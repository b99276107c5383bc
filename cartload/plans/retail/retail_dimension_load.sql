-- uses: sku_catalogue, shop_rows
WITH attributes AS (
    SELECT DISTINCT source_table, cells['sku_id'] AS sku_id,
           cells[if(source_table = 'sku_attr_value', 'attr_id', 'sale_attr_id')] AS attr_id,
           cells[if(source_table = 'sku_attr_value', 'value_id', 'sale_attr_value_id')] AS value_id,
           cells[if(source_table = 'sku_attr_value', 'attr_name', 'sale_attr_name')] AS attr_name,
           cells[if(source_table = 'sku_attr_value', 'value_name', 'sale_attr_value_name')] AS value_name
    FROM shop_rows WHERE source_table IN ('sku_attr_value', 'sku_sale_attr_value')
), lists AS (
    SELECT source_table, sku_id,
           list(struct_pack(attr_id, value_id, attr_name, value_name) ORDER BY attr_id NULLS FIRST,
                value_id NULLS FIRST, attr_name NULLS FIRST, value_name NULLS FIRST) AS entries
    FROM attributes GROUP BY ALL
)
SELECT s.sku_id, sku_name, price, is_sale, spu_id, p.cells['spu_name'] AS spu_name, category3_id, category3_name,
       category2_id, category2_name, category1_id, category1_name, tm_id, tm_name,
       a.entries AS attrs, b.entries AS sale_attrs, DATE '2025-04-08' AS ds
FROM sku_catalogue s
LEFT JOIN shop_rows p ON p.source_table = 'spu_info' AND p.id = s.spu_id
LEFT JOIN lists a ON a.source_table = 'sku_attr_value' AND a.sku_id = s.sku_id
LEFT JOIN lists b ON b.source_table = 'sku_sale_attr_value' AND b.sku_id = s.sku_id
