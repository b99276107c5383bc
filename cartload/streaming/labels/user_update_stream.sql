-- uses: shop_versions
SELECT id, cells['user_level'] AS user_level, cells['gender'] AS gender,
       DATE '1970-01-01' + TRY_CAST(cells['birthday'] AS INTEGER) AS birthday, ts_ms, change_id
FROM shop_versions WHERE source_table = 'user_info'
QUALIFY seq = max(seq) OVER (PARTITION BY id)
