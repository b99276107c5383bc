-- Valid lines other than launches.
-- uses: log_lines
SELECT * FROM log_lines WHERE is_view
