-- uses: log_views
WITH landed AS MATERIALIZED (
    SELECT dt, mid, sid, during_time, (make_timestamp(epoch_us(received_at)) + INTERVAL 8 HOUR)::DATE AS landed_day
    FROM log_views JOIN app_log USING (log_id)
)
SELECT run.landed_day, run.dt, new_views, count(*) AS page_views, count(DISTINCT mid) AS visitors,
       count(DISTINCT sid) AS sessions, coalesce(sum(during_time), 0)::BIGINT AS during_time
FROM (SELECT landed_day, dt, count(*) AS new_views FROM landed GROUP BY ALL) run
JOIN landed ON landed.dt = run.dt AND landed.landed_day <= run.landed_day
GROUP BY ALL
