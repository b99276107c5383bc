-- Values are taken in hundredths so that bins are found in whole numbers.
-- uses: buyer_measures
WITH hundredths AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS measure,
           (100 * unnest([recency, frequency, monetary]))::BIGINT AS amount
    FROM buyer_measures
), bins AS (
    SELECT measure, min(amount) AS low, max(amount) - low AS width, unnest(range(20))::INTEGER AS bin
    FROM hundredths GROUP BY measure
)
SELECT b.measure, bin, (low + width * bin / 20) / 100 AS bin_start, (low + width * (bin + 1) / 20) / 100 AS bin_end,
       count(*) FILTER (bin = if(width = 0, 0, least(20 * (amount - low) // nullif(width, 0), 19))) AS user_count
FROM bins b JOIN hundredths USING (measure)
GROUP BY ALL
