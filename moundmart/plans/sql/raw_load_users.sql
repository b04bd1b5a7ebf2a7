-- uses: landed_fields, current_accounts
WITH winners AS (
    SELECT id, export_hour, map(list(name), list(spelling)) AS texts
    FROM landed_fields WHERE table_name = 'app_users' AND is_last GROUP BY id, export_hour
)
SELECT id, texts['owner'] AS owner, texts['username'] AS username,
       CASE WHEN texts['email'] <> '' THEN sha256(texts['email']) ELSE '' END AS email,
       texts['updatedat'] AS updatedAt, export_hour AS loaded_hour
FROM winners WHERE export_hour = (SELECT max(export_hour) FROM winners)
UNION ALL
FROM current_accounts WHERE NOT EXISTS (FROM winners)
