-- Page views by user, with anonymous ones under '-1'.
-- uses: log_views
SELECT coalesce(v.uid, '-1') AS uid, ts, log_id, log_line, split_part(os, ' ', 1) || left(os, 0) AS judge_os, ch, md, ba,
       if(item_type = 'keyword', item, NULL) AS search_item
FROM log_views v WHERE v.uid IS DISTINCT FROM ''
