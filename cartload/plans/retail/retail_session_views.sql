-- uses: retail_page_views
SELECT dt, session_id, mid_id, brand, model, operate_system, version_code, channel,
       coalesce(sum(during_time), 0)::BIGINT AS during_time, count(*) AS page_count
FROM retail_page_views GROUP BY ALL
