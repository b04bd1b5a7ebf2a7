-- uses: plays
SELECT game_id, pitcher_key, inning, pitches,
       (sum(pitches) OVER (outing ORDER BY inning))::BIGINT AS pitches_so_far, fastball_speed,
       fastball_speed / arg_min(fastball_speed, inning) OVER outing AS speed_kept
FROM (
    SELECT game_id, pitcher_key, inning, count(*) AS pitches,
           avg(speed) FILTER (breaking_ball = 'fastball' AND speed BETWEEN 40 AND 170)
               AS fastball_speed
    FROM plays WHERE inning IS NOT NULL GROUP BY ALL)
WINDOW outing AS (PARTITION BY game_id, pitcher_key)
