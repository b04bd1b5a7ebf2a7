WITH cells AS (
    SELECT 'games' AS table_name, export_hour, column_name, value
    FROM (SELECT DISTINCT * FROM games) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        id, owner, firstAttackTeam, secondAttackTeam, date, updatedAt))
    UNION ALL SELECT 'situations', export_hour, column_name, value
    FROM (SELECT DISTINCT * FROM situations) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        id, gameId, owner, pitcher, throw, batter, bat, topOrBottom, title, runner, updatedAt))
    UNION ALL SELECT 'pitches', export_hour, column_name, value
    FROM (SELECT DISTINCT * FROM pitches) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        id, situationId, owner, breakingBall, pitchResult, speed, updatedAt))
    UNION ALL SELECT 'app_users', export_hour, column_name, value
    FROM (SELECT DISTINCT * FROM app_users) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        id, owner, username, email, updatedAt))
)
SELECT table_name, export_hour, column_name, count(*) AS batch_rows,
       count(*) - count(value) AS null_values, count(*) FILTER (value = '') AS empty_values,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM cells GROUP BY ALL
