SELECT clientid AS client_id, rank() OVER (ORDER BY clientid) AS client_key, client_name,
       locationid AS location_id, phone_number, email
FROM client
