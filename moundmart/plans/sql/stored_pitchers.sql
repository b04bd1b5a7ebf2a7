-- The pitcher dimension that each schedule ends with.
-- uses: build_events
SELECT DISTINCT schedule, pitcher_key, owner, pitcher AS pitcher_name, throw,
       team_for_pitcher AS pitcher_team, 'NO' AS is_missing,
       built_at AS created_at, built_at AS updated_at
FROM build_events WHERE adds_pitcher
