-- Every pitcher and batter with their number of events.
-- uses: plays
SELECT 'pitcher' AS role, pitcher_key AS player_key, owner, pitcher AS player_name, throw AS hand,
       team_for_pitcher AS team, count(*) AS pitches
FROM plays GROUP BY ALL
UNION ALL
SELECT 'batter', batter_key, owner, batter, bat, team_for_batter, count(*) FROM plays GROUP BY ALL
