-- uses: plays
WITH daily AS (
    SELECT pitcher_key, game_day, count(*) AS pitches, count(DISTINCT game_id) AS games
    FROM plays WHERE game_day IS NOT NULL GROUP BY ALL
)
SELECT d.*, (sum(e.pitches) FILTER (d.game_day - e.game_day <= 6))::BIGINT AS pitches_7_days,
       (min(nullif(d.game_day - e.game_day, 0)) - 1)::INT AS rest_days
FROM daily d JOIN daily e ON e.pitcher_key = d.pitcher_key AND e.game_day <= d.game_day
GROUP BY d.pitcher_key, d.game_day, d.pitches, d.games
