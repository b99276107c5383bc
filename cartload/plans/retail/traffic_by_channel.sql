-- uses: retail_session_views, run_day_spans
SELECT recent_days, channel, count(DISTINCT mid_id) AS uv_count,
       (sum(during_time) // (1000 * count(*)))::BIGINT AS avg_duration_sec,
       (sum(page_count) // count(*))::BIGINT AS avg_page_count, count(*) AS sv_count,
       ((200 * count(*) FILTER (page_count = 1) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(16, 2) AS bounce_rate
FROM retail_session_views JOIN run_day_spans ON dt BETWEEN first_day AND last_day
GROUP BY ALL
