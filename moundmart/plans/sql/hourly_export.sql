-- uses: full_export_load
SELECT table_name, id, table_name || '/20240810_23' AS folder, owner, updated_at
FROM full_export_load
WHERE table_name = 'app_users' OR updated_at >= '2024-08-10T22:00:00.000Z'
