-- uses: shop_versions, master_rows
WITH comments AS (
    SELECT id, ts_ms, cells['user_id'] AS user_id, cells['comment_txt'] AS msg
    FROM shop_versions WHERE source_table = 'comment_info'
    QUALIFY change_id = min(change_id) OVER (PARTITION BY id, ts_ms)
), findings AS (
    SELECT *,
           (SELECT w.id FROM master_rows w WHERE source_table = 'block_word' AND w.id = string_split(rtrim(msg, ','), ',')[-1]) AS blocked,
           (SELECT string_agg(w.id, ', ' ORDER BY w.id) FROM master_rows w
            WHERE source_table = 'suspect_word' AND w.id <> ''
              AND contains(translate(msg, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                           translate(w.id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))) AS suspected
    FROM comments
)
SELECT id, ts_ms, user_id, msg, (blocked IS NOT NULL)::INTEGER AS is_violation,
       CASE WHEN blocked IS NOT NULL THEN 'P0' WHEN suspected IS NOT NULL THEN 'P1' ELSE '' END AS violation_grade,
       coalesce(blocked, suspected, '') AS violation_msg
FROM findings
