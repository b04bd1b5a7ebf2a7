-- The accounts of the last export, with hashed addresses.
SELECT DISTINCT id, owner, username, CASE WHEN email <> '' THEN sha256(email) ELSE '' END AS email,
       updatedAt, export_hour
FROM app_users WHERE export_hour = (SELECT max(export_hour) FROM app_users)
