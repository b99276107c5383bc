-- uses: shop_versions, sku_catalogue, affinities
WITH signals AS (
    SELECT l.id AS detail_id, o.cells['user_id'] AS uid, o.ts_ms,
           list_max([h FOR h IN [0, 6, 9, 12, 14, 18, 22]
                     IF h <= hour(epoch_ms(TRY_CAST(o.cells['create_time'] AS BIGINT)) + INTERVAL 8 HOUR)]) AS slot,
           CASE WHEN TRY_CAST(o.cells['total_amount'] AS DECIMAL(16, 2)) < 1000 THEN 'low'
                WHEN TRY_CAST(o.cells['total_amount'] AS DECIMAL(16, 2)) < 4000 THEN 'middle'
                WHEN TRY_CAST(o.cells['total_amount'] AS DECIMAL(16, 2)) >= 4000 THEN 'high' END AS tier,
           tm_name AS brand, category1_name AS category
    FROM shop_versions l
    JOIN shop_versions o ON o.source_table = 'order_info' AND o.id = l.cells['order_id'] AND abs(o.ts_ms - l.ts_ms) <= 120000
    LEFT JOIN sku_catalogue ON sku_id = l.cells['sku_id']
    WHERE l.source_table = 'order_detail'
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq, o.seq) = 1
)
SELECT signals.*,
       [round(0.10 * x, 3)::DECIMAL(6, 3) FOR x IN coalesce(s.bands, [0, 0, 0, 0, 0, 0])] AS slot_scores,
       [round(0.15 * x, 3)::DECIMAL(6, 3) FOR x IN coalesce(t.bands, [0, 0, 0, 0, 0, 0])] AS tier_scores,
       [round(0.20 * x, 3)::DECIMAL(6, 3) FOR x IN coalesce(b.bands, ob.bands, [0, 0, 0, 0, 0, 0])] AS brand_scores,
       [round(0.30 * x, 3)::DECIMAL(6, 3) FOR x IN coalesce(c.bands, oc.bands, [0, 0, 0, 0, 0, 0])] AS category_scores
FROM signals
LEFT JOIN affinities s ON s.signal = 'slot:' || slot
LEFT JOIN affinities t ON t.signal = 'tier:' || tier
LEFT JOIN affinities b ON b.signal = 'brand:' || brand
LEFT JOIN affinities ob ON ob.signal = 'brand:other' AND brand IS NOT NULL
LEFT JOIN affinities c ON c.signal = 'category:' || category
LEFT JOIN affinities oc ON oc.signal = 'category:other' AND category IS NOT NULL
