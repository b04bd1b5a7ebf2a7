-- The mart after a build in every hour, with each row's pitch and build.
-- uses: stored_facts, stored_pitchers, stored_batters
SELECT owner_id, email, title, date, year(game_day)::INT AS year, month(game_day)::INT AS month,
       batter_name, bat, batter_team, pitcher_name, throw, pitcher_team, pitching_number,
       pitch_x_position, pitch_y_position, speed, pitching_type_name, result_english_name,
       pitching_result_name, inning, top_bottom, out_counts, runner_code, runner_description,
       pitching_id, stored_facts.created_at AS built_hour
FROM stored_facts
JOIN (SELECT DISTINCT owner_key, owner_id, email FROM owner_versions) USING (owner_key)
JOIN stored_pitchers USING (schedule, pitcher_key)
JOIN stored_batters USING (schedule, batter_key)
JOIN (SELECT DISTINCT game_day_key, date, game_day FROM build_events) USING (game_day_key)
JOIN half_innings USING (inning_key)
JOIN out_states USING (out_count_key)
JOIN pitch_numbers USING (pitching_number_key)
JOIN runner_states USING (runner_key)
JOIN pitch_types USING (pitching_type_key)
JOIN pitch_results USING (pitching_result_key)
WHERE schedule = 'hourly'
