-- uses: shop_versions
SELECT id, start_date,
       coalesce(lead(start_date) OVER (PARTITION BY id ORDER BY start_date) - 1, DATE '9999-12-31') AS end_date,
       left(cells['name'], 1) || '*' AS name,
       CASE WHEN regexp_full_match(cells['phone_num'], '1[3-9][0-9]{9}')
            THEN left(cells['phone_num'], 3) || '****' || right(cells['phone_num'], 4) END AS phone_num,
       CASE WHEN regexp_full_match(cells['email'], '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+')
            THEN '***@' || split_part(cells['email'], '@', 2) END AS email,
       cells['user_level'] AS user_level, DATE '1970-01-01' + TRY_CAST(cells['birthday'] AS INTEGER) AS birthday,
       cells['gender'] AS gender
FROM (
    SELECT *, (epoch_ms(ts_ms) + INTERVAL 8 HOUR)::DATE AS start_date
    FROM shop_versions WHERE source_table = 'user_info'
    QUALIFY seq = max(seq) OVER (PARTITION BY id, start_date)
)
