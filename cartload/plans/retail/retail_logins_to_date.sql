-- uses: retail_logins
SELECT user_id, login_days[1] AS first_login_date, login_days[-2] AS previous_login_date,
       login_days[-1] AS last_login_date, DATE '2025-04-08' AS dt
FROM (SELECT user_id, list(DISTINCT dt ORDER BY dt) AS login_days FROM retail_logins WHERE dt <= DATE '2025-04-08' GROUP BY ALL)
