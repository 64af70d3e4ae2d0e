SELECT entry_code AS title_id, rank() OVER (ORDER BY entry_code) AS title_key, md5(entry_code) AS hash_key,
       entry_name AS title_name, TRY_CAST(regexp_extract(entry_code[2:], '^[+-]?\d+$') AS INTEGER) AS level_rank,
       list_position(['Junior Consultant', 'Consultant', 'Senior Consultant', 'Lead Consultant', 'Project Manager',
                      'Vice President'], entry_name) AS title_level
FROM code_list
WHERE list_name = 'title'
