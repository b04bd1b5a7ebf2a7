WITH deliveries AS (
    SELECT 'games' AS table_name, id, export_hour, updatedAt FROM games
    UNION SELECT 'situations', id, export_hour, updatedAt FROM situations
    UNION SELECT 'pitches', id, export_hour, updatedAt FROM pitches
), judged AS (
    SELECT *, TRY_CAST(left(updatedAt, 23) AS TIMESTAMP) AS parsed,
           CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S.%gZ') = updatedAt THEN parsed END
               AS saved_at,
           coalesce(updatedAt, '')
               < strftime(export_hour - INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S.%gZ')
               AS is_missed,
           row_number() OVER (PARTITION BY table_name, id ORDER BY export_hour) = 1 AS is_new
    FROM deliveries
)
SELECT table_name, export_hour, count(*) AS delivered, count(*) FILTER (is_missed) AS missed,
       count(*) FILTER (is_missed AND is_new) AS missed_new, count(*) - count(saved_at) AS untimed,
       max(epoch_ms(export_hour) - epoch_ms(saved_at)) AS max_lag_ms
FROM judged GROUP BY ALL
