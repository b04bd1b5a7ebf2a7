-- The type 2 history of owners.
WITH snapshots AS (
    SELECT owner AS owner_id, export_hour AS valid_from, username,
           CASE WHEN email <> '' THEN sha256(email) ELSE '' END AS hashed
    FROM app_users
    WHERE owner IS NOT NULL AND concat(email, username) <> ''
    QUALIFY row_number() OVER (PARTITION BY owner, export_hour ORDER BY id DESC) = 1
), changes AS (
    SELECT * FROM snapshots
    WINDOW in_time AS (PARTITION BY owner_id ORDER BY valid_from)
    QUALIFY hashed IS DISTINCT FROM lag(hashed) OVER in_time
         OR username IS DISTINCT FROM lag(username) OVER in_time
)
SELECT md5(concat_ws('||', owner_id, hashed, username)) AS owner_key, owner_id, hashed AS email,
       username, valid_from,
       lead(valid_from) OVER (PARTITION BY owner_id ORDER BY valid_from) AS valid_to
FROM changes
