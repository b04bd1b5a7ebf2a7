-- uses: build_events
SELECT game_day_key, date, year(game_day)::INT AS year, month(game_day)::INT AS month,
       'NO' AS is_missing, min(built_at) AS created_at, min(built_at) AS updated_at
FROM build_events
WHERE schedule = 'twice' AND (game_day_key IS NOT NULL OR built_at = '2024-08-10 06:00:00')
GROUP BY game_day_key, date, game_day
