-- uses: freight_histories
SELECT id, start_date, end_date, cells['user_id'] AS user_id,
       CASE WHEN regexp_full_match(cells['phone'], '(13[0-9]|14[01456879]|15[0-35-9]|16[2567]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{8}')
            THEN md5(cells['phone']) END AS phone,
       cells['province_id'] AS province_id, cells['city_id'] AS city_id, cells['district_id'] AS district_id,
       cells['complex_id'] AS complex_id, cells['address'] AS address, cells['is_default'] AS is_default
FROM freight_histories WHERE source_table = 'user_address'
