SELECT entryid AS business_unit_id, rank() OVER (ORDER BY entryid) AS business_unit_key,
       md5(CAST(entryid AS VARCHAR)) AS hash_key, entry_name AS business_unit_name
FROM code_list
WHERE list_name = 'business_unit'
