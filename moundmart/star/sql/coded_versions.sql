-- play_versions with the seven lookup keys.
-- uses: play_versions
SELECT *,
    (SELECT min(pitching_type_key) FROM pitch_types
     WHERE pitching_type_english_name = e.breaking_ball) AS pitching_type_key,
    (SELECT min(inning_key) FROM half_innings h
     WHERE h.inning = e.inning AND top_bottom_english = e.top_or_bottom) AS inning_key,
    (SELECT min(count_key) FROM ball_counts c
     WHERE c.strikes = e.strikes AND c.balls = e.balls) AS count_key,
    (SELECT min(out_count_key) FROM out_states o
     WHERE o.out_counts = e.out_counts) AS out_count_key,
    (SELECT min(runner_key) FROM runner_states WHERE runner_code = e.runner) AS runner_key,
    (SELECT min(pitching_result_key) FROM pitch_results
     WHERE result_english_name = e.pitch_result) AS pitching_result_key,
    (SELECT min(pitching_number_key) FROM pitch_numbers
     WHERE pitching_number = e.sequence) AS pitching_number_key,
    owner || pitcher || team_for_pitcher IS NOT NULL AS has_pitcher,
    owner || batter || team_for_batter IS NOT NULL AS has_batter
FROM play_versions e
