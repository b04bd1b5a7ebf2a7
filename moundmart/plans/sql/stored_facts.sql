-- The fact that each schedule ends with: every pitch as the first build to see it resolved it.
-- uses: build_events, owner_versions
WITH first_seen AS (
    SELECT *,
        bool_or(adds_pitcher) OVER (PARTITION BY schedule, owner, pitcher, throw, team_for_pitcher)
            AS pitcher_stored,
        bool_or(adds_batter) OVER (PARTITION BY schedule, owner, batter, bat, team_for_batter)
            AS batter_stored
    FROM build_events
    QUALIFY built_at = min(built_at) OVER (PARTITION BY schedule, id)
)
SELECT schedule, id AS pitching_id,
       CASE WHEN has_pitcher AND pitcher_stored THEN pitcher_key END AS pitcher_key,
       CASE WHEN has_batter AND batter_stored AND bat IS NOT NULL THEN batter_key END AS batter_key,
       owner_key, pitching_type_key, game_day_key, inning_key, count_key, out_count_key, runner_key,
       pitching_result_key, pitching_number_key, speed, pitch_x_position, pitch_y_position, title,
       built_at AS created_at
FROM first_seen
LEFT JOIN owner_versions
    ON owner_id = owner AND valid_from <= cutoff AND cutoff < coalesce(valid_to, 'infinity')
