-- Each well-formed change of the shop's feed once. `cells` is its image; `seq` orders the changes.
SELECT *, row_number() OVER (ORDER BY ts_ms, change_id) AS seq
FROM (
    SELECT DISTINCT ON (change_id) *, CASE op WHEN 'd' THEN before_row ELSE after_row END AS cells, cells['id'] AS id
    FROM shop_changes
)
WHERE op IN ('r', 'c', 'u', 'd') AND source_table IS NOT NULL AND ts_ms IS NOT NULL AND id IS NOT NULL
