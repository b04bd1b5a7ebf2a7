-- uses: landed_states
SELECT id, export_hour, texts['owner'] AS owner, texts['username'] AS username,
       texts['email'] AS email
FROM landed_states WHERE table_name = 'app_users'
