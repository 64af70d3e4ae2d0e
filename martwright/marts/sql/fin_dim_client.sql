-- uses: stage_clients
SELECT client_id, md5(CAST(client_id AS VARCHAR)) AS client_key, client_name, state, city, phone_number AS phone, email
FROM stage_clients
