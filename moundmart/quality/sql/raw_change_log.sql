WITH versions AS (
    SELECT DISTINCT 'games' AS table_name, * EXCLUDE (firstAttackMember, secondAttackMember, pk)
    FROM games
    UNION ALL BY NAME
    SELECT DISTINCT 'situations' AS table_name, * EXCLUDE (detailsForNextBatter) FROM situations
    UNION ALL BY NAME
    SELECT DISTINCT 'pitches' AS table_name, * EXCLUDE (pitchInfo) FROM pitches
), cells AS (
    FROM (SELECT export_hour, COLUMNS(* EXCLUDE (export_hour))::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS(* EXCLUDE (table_name, id, export_hour, updatedAt))))
), compared AS (
    SELECT *, lag(id) OVER in_time IS NULL AS is_first,
           NOT is_first AND value IS DISTINCT FROM lag(value) OVER in_time AS differs,
           coalesce(updatedAt < lag(updatedAt) OVER in_time, false) AS reverted
    FROM cells WINDOW in_time AS (PARTITION BY table_name, id, name ORDER BY export_hour)
)
SELECT table_name, id, export_hour,
       CASE WHEN is_first THEN 'insert' WHEN bool_or(differs) THEN 'update'
            ELSE 'unchanged' END AS change,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (differs), '') AS changed_fields,
       reverted
FROM compared GROUP BY table_name, id, export_hour, is_first, reverted
