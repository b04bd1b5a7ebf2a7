-- The events that each build sees, worked out from scratch for every build of two schedules.
-- uses: coded_versions
WITH builds AS (
    SELECT DISTINCT 'hourly' AS schedule, export_hour AS built_at, export_hour AS cutoff
    FROM (SELECT export_hour FROM games UNION SELECT export_hour FROM situations
          UNION SELECT export_hour FROM pitches UNION SELECT export_hour FROM app_users)
    UNION ALL SELECT 'twice', TIMESTAMP '2024-08-10 06:00:00', TIMESTAMP '2024-08-10 06:00:00'
    UNION ALL SELECT 'twice', TIMESTAMP '2024-08-10 23:00:00', TIMESTAMP '9999-01-01 00:00:00'
), seen_pitches AS (
    SELECT builds.*, id, max(export_hour) AS pitch_hour
    FROM builds JOIN pitches ON export_hour <= cutoff GROUP BY ALL
), seen_situations AS (
    SELECT cutoff, id AS situation_id, max(export_hour) AS situation_hour
    FROM builds JOIN situations ON export_hour <= cutoff GROUP BY ALL
), seen_games AS (
    SELECT cutoff, id AS game_id, max(export_hour) AS game_hour
    FROM builds JOIN games ON export_hour <= cutoff GROUP BY ALL
)
SELECT *,
       built_at = min(built_at) OVER (PARTITION BY schedule, pitcher_key) AS adds_pitcher,
       built_at = min(built_at) OVER (PARTITION BY schedule, batter_key) AS adds_batter
FROM coded_versions
JOIN seen_pitches USING (id, pitch_hour)
JOIN seen_situations USING (cutoff, situation_id, situation_hour)
JOIN seen_games USING (cutoff, game_id, game_hour)
