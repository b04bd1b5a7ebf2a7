-- uses: marked_mart
SELECT *, pitches / sum(pitches)
           OVER (PARTITION BY owner_id, pitcher_name, throw, pitcher_team, bat)
    AS share
FROM (
    SELECT owner_id, pitcher_name, throw, pitcher_team, bat,
           floor(pitch_x_position / 60)::INT AS cell_x, floor(pitch_y_position / 60)::INT AS cell_y,
           count(*) AS pitches, count(*) FILTER (is_hit) AS hits,
           count(*) FILTER (is_miss) AS misses
    FROM marked_mart WHERE cell_x IS NOT NULL AND cell_y IS NOT NULL GROUP BY ALL)
