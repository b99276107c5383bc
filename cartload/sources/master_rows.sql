-- The active rows of the lookup tables.
SELECT source_table, id, cells FROM master_data WHERE is_deleted = '0'
