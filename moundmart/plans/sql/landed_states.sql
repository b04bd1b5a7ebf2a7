-- The backfilled raw tables as each build over the landed files finds them. Fields are maps.
-- uses: backfilled_fields, landed_arrays, landed_fields
WITH batches AS (
    SELECT export_hour, bool_or(file_id IN (SELECT file_id FROM landed_arrays)) AS is_sound
    FROM landing_files WHERE table_name IN ('games', 'situations', 'pitches', 'app_users')
    GROUP BY table_name, export_hour
), builds AS (
    SELECT export_hour AS built_at FROM batches GROUP BY ALL HAVING bool_and(is_sound)
), fields AS (
    SELECT table_name, id, export_hour, name, spelling, number FROM landed_fields
    QUALIFY arrival = max(arrival) OVER (PARTITION BY table_name, id, export_hour)
    UNION ALL SELECT table_name, id, TIMESTAMP '0001-01-01', name, spelling, number
    FROM backfilled_fields WHERE name <> 'email'
    UNION ALL SELECT DISTINCT 'app_users', id, TIMESTAMP '0001-01-01', 'email', email, NULL
    FROM main.app_users QUALIFY export_hour = max(export_hour) OVER ()
), versions AS (
    SELECT table_name, id, export_hour AS landed_at, map(list(name), list(spelling)) AS texts,
           map(list(name), list(number)) AS numbers
    FROM fields GROUP BY ALL
)
SELECT table_name, id, built_at AS export_hour, texts, numbers
FROM versions JOIN builds ON landed_at <= built_at
QUALIFY landed_at = max(landed_at) OVER (
    PARTITION BY table_name, built_at, if(table_name = 'app_users', '', id))
