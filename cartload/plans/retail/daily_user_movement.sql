-- uses: users_as_of_days
SELECT dt, count(*) FILTER (first_login = dt) AS new_users,
       count(*) FILTER (last_login = dt AND first_login < dt) AS old_users,
       count(*) FILTER (last_login = dt AND dt - earlier_login >= 8) AS back_users,
       count(*) FILTER (dt - last_login = 7) AS churned_users
FROM users_as_of_days GROUP BY dt
