SELECT
    locationid AS location_id, clientid AS client_id, client_name, phone_number, email,
    TRY_CAST(regexp_extract(last_update, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS last_update_ts,
    state_name AS state, entry_name AS city
FROM client
LEFT JOIN code_list ON list_name = 'location' AND entryid = locationid
