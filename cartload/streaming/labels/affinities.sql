-- The six age-band affinities of each signal value.
-- uses: master_rows
SELECT id AS signal, [coalesce(TRY_CAST(cells['band' || band] AS DECIMAL(12, 6)), 0) FOR band IN range(1, 7)] AS bands
FROM master_rows WHERE source_table = 'age_affinity'
