-- uses: freight_histories
SELECT id, start_date, end_date, cells['login_name'] AS login_name, md5(cells['passwd']) AS passwd,
       md5(cells['real_name']) AS real_name,
       CASE WHEN regexp_full_match(cells['phone_num'], '(13[0-9]|14[01456879]|15[0-35-9]|16[2567]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{8}')
            THEN md5(cells['phone_num']) END AS phone_num,
       CASE WHEN regexp_full_match(cells['email'], '[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+')
            THEN md5(cells['email']) END AS email,
       cells['user_level'] AS user_level, cells['gender'] AS gender,
       DATE '1970-01-01' + TRY_CAST(cells['birthday'] AS INTEGER) AS birthday
FROM freight_histories WHERE source_table = 'user_info'
