SELECT coalesce('day=' || strftime(epoch_ms(if(ts < 10000000000, 1000 * ts, ts)) + INTERVAL 8 HOUR, '%Y%m%d'), 'error_bucket') AS bucket,
       count(*) AS line_count, sum(strlen(log_line))::BIGINT AS byte_count
FROM (
    SELECT log_line, (TRY_CAST(log_line AS JSON) -> '$.ts')::VARCHAR AS digits,
           CASE WHEN regexp_full_match(digits, '[0-9]{1,13}') THEN digits::BIGINT END AS ts
    FROM app_log WHERE log_line IS NOT NULL
)
GROUP BY ALL
