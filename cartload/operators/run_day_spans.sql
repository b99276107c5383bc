-- The trailing spans of the default run day.
SELECT recent_days, DATE '2025-04-08' - (recent_days - 1) AS first_day, DATE '2025-04-08' AS last_day
FROM (VALUES (1), (7), (30)) AS spans(recent_days)
