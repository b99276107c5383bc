-- uses: user_views
SELECT DISTINCT uid, (epoch_ms(ts // 120000 * 120000) + INTERVAL 8 HOUR)::VARCHAR AS stt, count(*) OVER so_far AS pv,
       list_sort(list_distinct(list(DISTINCT judge_os) OVER so_far)) AS os_set,
       list_sort(list_distinct(list(DISTINCT ch) OVER so_far)) AS ch_set,
       list_sort(list_distinct(list(DISTINCT md) OVER so_far)) AS md_set,
       list_sort(list_distinct(list(DISTINCT ba) OVER so_far)) AS ba_set,
       count(DISTINCT search_item) OVER so_far AS search_terms
FROM (SELECT DISTINCT ON (log_line) * FROM user_views)
WINDOW so_far AS (PARTITION BY uid ORDER BY ts // 120000)
