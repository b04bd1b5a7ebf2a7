-- The batter dimension that each schedule ends with.
-- uses: build_events
SELECT DISTINCT schedule, batter_key, owner, batter AS batter_name, bat,
       team_for_batter AS batter_team, 'NO' AS is_missing,
       built_at AS created_at, built_at AS updated_at
FROM build_events WHERE adds_batter
