-- The carrier's dictionary.
-- uses: master_rows
SELECT id AS code, cells['name'] AS name FROM master_rows WHERE source_table = 'freight_dic'
