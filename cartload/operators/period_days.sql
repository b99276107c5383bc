-- The default reporting period.
SELECT range::DATE AS dt FROM range(DATE '2025-03-01', DATE '2025-04-10', INTERVAL 1 DAY)
