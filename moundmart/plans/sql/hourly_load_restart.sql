WITH deliveries AS (
    SELECT 'games' AS table_name, id, export_hour AS run_hour FROM games
    UNION SELECT 'situations', id, export_hour FROM situations
    UNION SELECT 'pitches', id, export_hour FROM pitches
    UNION SELECT 'app_users', id, export_hour FROM app_users
), runs AS (
    SELECT DISTINCT unnest(['games', 'situations', 'pitches', 'app_users']) AS table_name, run_hour
    FROM deliveries
), contents AS (
    -- The ids that each raw table holds just before each run.
    SELECT r.table_name, r.run_hour, id
    FROM runs r JOIN deliveries d ON d.table_name = r.table_name AND d.run_hour < r.run_hour
    QUALIFY r.table_name <> 'app_users'
         OR d.run_hour = max(d.run_hour) OVER (PARTITION BY r.table_name, r.run_hour)
), counts AS (
    SELECT table_name, run_hour, count(arrives) AS batch_rows, count(held) AS rows_before,
           count(arrives + held) AS updated
    FROM (SELECT *, 1 AS arrives FROM deliveries)
    FULL JOIN (SELECT DISTINCT *, 1 AS held FROM contents) USING (table_name, run_hour, id)
    RIGHT JOIN runs USING (table_name, run_hour)
    GROUP BY ALL
)
SELECT table_name, run_hour,
       CASE WHEN batch_rows = 0 THEN 'skip' WHEN rows_before = 0 THEN 'create'
            WHEN table_name = 'app_users' THEN 'overwrite' ELSE 'merge' END AS action,
       batch_rows, batch_rows - updated AS inserted, updated,
       CASE WHEN action = 'overwrite' THEN rows_before - updated ELSE 0 END AS deleted,
       rows_before + inserted - deleted AS table_rows
FROM counts
