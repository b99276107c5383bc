-- uses: shop_rows, master_rows
WITH promotions AS (
    SELECT if(source_table = 'coupon_info', 'coupon', 'activity') AS kind, id, cells,
           cells[kind || '_type'] AS type_code,
           TRY_CAST(cells['condition_amount'] AS DECIMAL(16, 2)) AS x, TRY_CAST(cells['condition_num'] AS BIGINT) AS n,
           TRY_CAST(cells['benefit_amount'] AS DECIMAL(16, 2)) AS y,
           TRY_CAST(cells['benefit_discount'] AS DECIMAL(16, 2)) AS d
    FROM shop_rows WHERE source_table IN ('coupon_info', 'activity_rule')
)
SELECT kind, p.id, if(kind = 'coupon', p.cells['coupon_name'], a.cells['activity_name']) AS name, type_code,
       t.cells['dic_name'] AS type_name, if(kind = 'coupon', r.cells['dic_name'], NULL) AS range_name,
       CASE WHEN kind || type_code IN ('coupon3201', 'activity3101') THEN 'spend ' || x || ', save ' || y
            WHEN kind || type_code IN ('coupon3202', 'activity3102') THEN 'buy ' || n || ', discount ' || d
            WHEN kind || type_code = 'coupon3203' THEN 'save ' || y
            WHEN kind || type_code = 'activity3103' THEN 'discount ' || d END AS benefit_rule
FROM promotions p
LEFT JOIN shop_rows a ON a.source_table = 'activity_info' AND a.id = p.cells['activity_id']
LEFT JOIN master_rows t ON t.source_table = 'base_dic' AND t.id = type_code
                       AND t.cells['parent_code'] = if(kind = 'coupon', '32', '31')
LEFT JOIN master_rows r ON r.source_table = 'base_dic' AND r.id = p.cells['range_type'] AND r.cells['parent_code'] = '33'
