-- uses: users_as_of_days
SELECT dt, recent_days, count(*) FILTER (dt - first_login < recent_days) AS new_user_count,
       count(*) FILTER (dt - last_login < recent_days) AS active_user_count
FROM (SELECT *, unnest([1, 7, 30]) AS recent_days FROM users_as_of_days)
GROUP BY dt, recent_days
