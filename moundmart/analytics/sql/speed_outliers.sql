-- uses: plays
SELECT *, median(abs(speed - median_speed)) OVER alike AS spread
FROM (
    SELECT id AS pitching_id, pitcher_key, breaking_ball, speed,
           median(speed::DOUBLE) OVER (PARTITION BY pitcher_key, breaking_ball) AS median_speed
    FROM plays WHERE speed IS NOT NULL AND breaking_ball IS NOT NULL)
WINDOW alike AS (PARTITION BY pitcher_key, breaking_ball)
QUALIFY count(*) OVER alike >= 10 AND abs(speed - median_speed) > 5 * greatest(spread, 1)
