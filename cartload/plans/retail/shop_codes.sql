-- The shop's dictionary.
-- uses: master_rows
SELECT id AS code, cells['dic_name'] AS name FROM master_rows WHERE source_table = 'base_dic'
