-- uses: order_transitions, period_days
SELECT g.milestone, g.dt,
       count(*) FILTER (t.dt = g.dt) AS count_1d,
       coalesce(sum(amount) FILTER (t.dt = g.dt), 0)::DECIMAL(16, 2) AS amount_1d,
       count(*) FILTER (t.dt > g.dt - 7) AS count_7d,
       coalesce(sum(amount) FILTER (t.dt > g.dt - 7), 0)::DECIMAL(16, 2) AS amount_7d,
       count(*) FILTER (t.dt > g.dt - 30) AS count_30d,
       coalesce(sum(amount) FILTER (t.dt > g.dt - 30), 0)::DECIMAL(16, 2) AS amount_30d,
       count(t.dt) AS count_td, coalesce(sum(amount), 0)::DECIMAL(16, 2) AS amount_td
FROM (SELECT dt, unnest(['dispatched', 'transfer_finished']) AS milestone FROM period_days) g
LEFT JOIN order_transitions t ON t.milestone = g.milestone AND t.dt <= g.dt
GROUP BY g.milestone, g.dt
