-- uses: retail_page_views
SELECT dt, mid_id, brand, model, operate_system, page_id,
       coalesce(sum(during_time), 0)::BIGINT AS during_time, count(*) AS view_count
FROM retail_page_views GROUP BY ALL
