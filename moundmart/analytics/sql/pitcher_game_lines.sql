-- uses: plate_appearances
SELECT game_id, pitcher_key, owner, date, count(*) AS batters_faced,
       sum(pitches)::BIGINT AS pitches,
       count(*) FILTER (outcome = 'hit') AS hits,
       count(*) FILTER (outcome = 'free_base') AS free_bases,
       count(*) FILTER (outcome = 'strikeout') AS strikeouts,
       count(*) FILTER (last_result = 'fourBaseHit') AS home_runs,
       min(inning) AS first_inning, max(inning) AS last_inning
FROM plate_appearances JOIN (SELECT DISTINCT situation_id, inning FROM plays) USING (situation_id)
GROUP BY ALL
