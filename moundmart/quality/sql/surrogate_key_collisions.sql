-- uses: player_pitches
SELECT * EXCLUDE (pitches), count(*) OVER (PARTITION BY role, player_key) AS players, pitches
FROM player_pitches QUALIFY players > 1
