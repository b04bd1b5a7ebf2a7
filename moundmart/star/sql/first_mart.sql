-- The mart of a first build, with each row's pitch.
-- uses: first_fact, plays
SELECT pitching_id, owner_id, email, title, date, year(game_day)::INT AS year,
       month(game_day)::INT AS month, batter_name, bat, batter_team, pitcher_name, throw,
       pitcher_team, pitching_number, pitch_x_position, pitch_y_position, speed, pitching_type_name,
       result_english_name, pitching_result_name, inning, top_bottom, out_counts, runner_code,
       runner_description
FROM first_fact
JOIN (SELECT DISTINCT owner_key, owner_id, email FROM owner_versions) USING (owner_key)
JOIN (SELECT DISTINCT pitcher_key, pitcher AS pitcher_name, throw, team_for_pitcher AS pitcher_team
      FROM plays) USING (pitcher_key)
JOIN (SELECT DISTINCT batter_key, batter AS batter_name, bat, team_for_batter AS batter_team
      FROM plays) USING (batter_key)
JOIN (SELECT DISTINCT game_day_key, date, game_day FROM plays) USING (game_day_key)
JOIN half_innings USING (inning_key)
JOIN out_states USING (out_count_key)
JOIN pitch_numbers USING (pitching_number_key)
JOIN runner_states USING (runner_key)
JOIN pitch_types USING (pitching_type_key)
JOIN pitch_results USING (pitching_result_key)
