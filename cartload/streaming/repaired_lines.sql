-- Valid lines with false new-visitor claims repaired.
-- uses: log_lines
SELECT * REPLACE (
    CASE WHEN is_new = '1' AND NOT coalesce(first(is_new) OVER device = '1' AND first(dt) OVER device = dt, false)
         THEN '0' ELSE is_new END AS is_new)
FROM log_lines
WINDOW device AS (PARTITION BY mid ORDER BY ts, log_id)
