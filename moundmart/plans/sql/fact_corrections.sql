-- uses: fact_incremental, first_fact
WITH stored_cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (owner_key, created_at))::VARCHAR FROM fact_incremental)
    UNPIVOT INCLUDE NULLS (was FOR name IN (COLUMNS(* EXCLUDE (pitching_id))))
), fresh_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM first_fact)
    UNPIVOT INCLUDE NULLS (now FOR name IN (COLUMNS(* EXCLUDE (pitching_id))))
), changes AS (
    SELECT pitching_id, string_agg(name, ',' ORDER BY name) AS names
    FROM stored_cells JOIN fresh_cells USING (pitching_id, name)
    WHERE was IS DISTINCT FROM now GROUP BY ALL
)
SELECT s.pitching_id, CASE WHEN f.pitching_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       coalesce(names, '') AS changed_columns, s.speed AS old_speed, f.speed AS new_speed
FROM fact_incremental s
LEFT JOIN first_fact f ON f.pitching_id = s.pitching_id
LEFT JOIN changes c ON c.pitching_id = s.pitching_id
WHERE f.pitching_id IS NULL OR names IS NOT NULL
