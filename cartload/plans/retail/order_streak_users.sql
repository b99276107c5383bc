-- uses: period_days, retail_fact_load
WITH order_days AS (SELECT DISTINCT user_id, date_id FROM retail_fact_load), streaks AS (
    SELECT a.user_id, a.date_id AS began
    FROM order_days a
    JOIN order_days b ON b.user_id = a.user_id AND b.date_id = a.date_id + 1
    JOIN order_days c ON c.user_id = a.user_id AND c.date_id = a.date_id + 2
)
SELECT dt, count(DISTINCT user_id) AS streak_users
FROM period_days LEFT JOIN streaks ON began >= dt - 6 AND began + 2 <= dt
GROUP BY dt
