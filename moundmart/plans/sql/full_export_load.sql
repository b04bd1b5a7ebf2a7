-- uses: current_games, current_situations, current_pitches, current_accounts
SELECT 'games' AS table_name, id, owner, updatedAt AS updated_at, firstAttackTeam AS label,
       NULL::DOUBLE AS x_position, NULL::VARCHAR AS email
FROM current_games
UNION ALL SELECT 'situations', id, owner, updatedAt, title, NULL, NULL FROM current_situations
UNION ALL SELECT 'pitches', id, owner, updatedAt, breakingBall,
                 CASE WHEN isfinite(pitchXPosition) THEN pitchXPosition END, NULL
FROM current_pitches
UNION ALL SELECT 'app_users', id, owner, updatedAt, username, NULL, email FROM current_accounts
