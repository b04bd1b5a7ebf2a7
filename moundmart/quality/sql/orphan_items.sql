-- uses: plays, current_games, current_situations, current_pitches
SELECT 'games' AS table_name, id, owner, NULL::VARCHAR AS parent_id, 'no_pitches' AS reason
FROM current_games WHERE id NOT IN (SELECT game_id FROM plays)
UNION ALL
SELECT 'situations', id, owner, gameId,
       CASE WHEN gameId IS NULL THEN 'null_parent'
            WHEN gameId NOT IN (SELECT id FROM games) THEN 'unknown_parent' ELSE 'no_pitches' END
FROM current_situations WHERE id NOT IN (SELECT situation_id FROM plays)
UNION ALL
SELECT 'pitches', id, owner, situationId,
       CASE WHEN situationId IS NULL THEN 'null_parent'
            WHEN situationId NOT IN (SELECT id FROM situations) THEN 'unknown_parent'
            ELSE 'orphan_parent' END
FROM current_pitches WHERE id NOT IN (SELECT id FROM plays)
