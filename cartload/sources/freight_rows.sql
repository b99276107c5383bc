-- The present rows of every carrier table.
-- uses: freight_log
SELECT * FROM freight_log QUALIFY seq = max(seq) OVER (PARTITION BY source_table, id) AND is_version
