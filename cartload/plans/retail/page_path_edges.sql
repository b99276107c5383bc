-- uses: log_views
SELECT dt, 'step-' || step || ':' || page_id AS source_page,
       coalesce('step-' || (step + 1) || ':' || next_page, 'null') AS target_page, count(*) AS path_count
FROM (
    SELECT dt, page_id, row_number() OVER visit AS step, lead(page_id) OVER visit AS next_page
    FROM log_views WHERE sid IS NOT NULL AND page_id IS NOT NULL
    WINDOW visit AS (PARTITION BY dt, sid ORDER BY ts, log_id)
)
GROUP BY ALL
