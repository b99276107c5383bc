-- Every state that a shop row has had.
-- uses: shop_log
SELECT * FROM shop_log WHERE op <> 'd'
