-- The last version per day of every user and address, with the range of days it is valid for.
-- uses: freight_log
SELECT source_table, id, cells,
       if(row_number() OVER by_day = 1, least(capture_day, create_day), capture_day) AS start_date,
       coalesce(lead(capture_day) OVER by_day - 1, DATE '9999-12-31') AS end_date
FROM (
    FROM freight_log WHERE source_table IN ('user_info', 'user_address') AND is_version
    QUALIFY seq = max(seq) OVER (PARTITION BY source_table, id, capture_day)
)
WINDOW by_day AS (PARTITION BY source_table, id ORDER BY capture_day)
