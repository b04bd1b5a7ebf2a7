-- uses: first_mart
SELECT owner_id, pitcher_name, throw, pitcher_team, year, pitching_type_name, count(*) AS pitches,
       count(*) / sum(count(*))
           OVER (PARTITION BY owner_id, pitcher_name, throw, pitcher_team, year)
           AS share,
       count(speed) AS timed, avg(speed) AS mean_speed, median(speed::DOUBLE) AS median_speed,
       max(speed) AS max_speed
FROM first_mart GROUP BY owner_id, pitcher_name, throw, pitcher_team, year, pitching_type_name
