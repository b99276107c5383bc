-- uses: shop_versions
SELECT u.id AS uid, u.ts_ms, coalesce(u.cells['gender'], 'home') AS gender,
       DATE '1970-01-01' + TRY_CAST(u.cells['birthday'] AS INTEGER) AS birthday,
       date_sub('year', birthday, DATE '2025-04-08')::INTEGER AS age, (year(birthday) // 10 * 10)::INTEGER AS decade,
       ['Capricorn', 'Aquarius', 'Pisces', 'Aries', 'Taurus', 'Gemini', 'Cancer', 'Leo', 'Virgo', 'Libra', 'Scorpio', 'Sagittarius', 'Capricorn']
           [month(birthday) + (day(birthday) >= [20, 19, 21, 20, 21, 22, 23, 23, 23, 24, 23, 22][month(birthday)])::INTEGER] AS zodiac_sign,
       s.cells['height'] AS height, s.cells['unit_height'] AS unit_height, s.cells['weight'] AS weight, s.cells['unit_weight'] AS unit_weight
FROM shop_versions u
JOIN shop_versions s ON s.source_table = 'user_info_sup_msg' AND s.cells['uid'] = u.id AND abs(s.ts_ms - u.ts_ms) <= 300000
WHERE u.source_table = 'user_info'
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY u.seq DESC, s.seq DESC) = 1
