-- The fact of a first build over all exports.
-- uses: coded_versions, owner_versions
SELECT id AS pitching_id,
       CASE WHEN has_pitcher THEN pitcher_key END AS pitcher_key,
       CASE WHEN has_batter AND bat IS NOT NULL THEN batter_key END AS batter_key,
       owner_key, pitching_type_key, game_day_key, inning_key, count_key, out_count_key, runner_key,
       pitching_result_key, pitching_number_key, speed, pitch_x_position, pitch_y_position, title
FROM coded_versions LEFT JOIN owner_versions ON owner_id = owner AND valid_to IS NULL
WHERE is_current
