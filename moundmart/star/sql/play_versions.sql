-- Every combination of a pitch's, its situation's and its game's deliveries.
-- uses: typed_games, typed_situations, typed_pitches
SELECT
    p.* EXCLUDE (export_hour, is_current),
    s.* EXCLUDE (export_hour, is_current, situation_id),
    g.* EXCLUDE (export_hour, is_current, game_id),
    p.export_hour AS pitch_hour, s.export_hour AS situation_hour, g.export_hour AS game_hour,
    p.is_current AND s.is_current AND g.is_current AS is_current,
    coalesce(list_position(['top', 'bottom'], top_or_bottom), 3) AS half,
    [second_attack_team, first_attack_team, ''][half] AS team_for_pitcher,
    [first_attack_team, second_attack_team, ''][half] AS team_for_batter,
    md5(concat_ws('||', owner, pitcher, throw, team_for_pitcher)) AS pitcher_key,
    md5(concat_ws('||', owner, batter, bat, team_for_batter)) AS batter_key,
    (10000 * year(game_day) + 100 * month(game_day) + day(game_day))::INT AS game_day_key
FROM typed_pitches p
JOIN typed_situations s ON s.situation_id = p.situation_id
JOIN typed_games g ON g.game_id = s.game_id
