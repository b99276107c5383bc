-- Every user's first, previous and last login day as of each day of the period.
-- uses: period_days, retail_logins
SELECT d.dt, user_id, min(l.dt) AS first_login, max(l.dt) FILTER (l.dt < d.dt) AS earlier_login, max(l.dt) AS last_login
FROM period_days d LEFT JOIN retail_logins l ON l.dt <= d.dt
GROUP BY ALL
