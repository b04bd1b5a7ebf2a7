-- uses: first_mart
SELECT CASE grouping(owner_id, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'owner' ELSE 'all' END AS level,
       owner_id, year, month, count(*) AS pitches,
       count(DISTINCT (owner_id, pitcher_name, throw, pitcher_team)) AS pitchers,
       count(DISTINCT (owner_id, batter_name, bat, batter_team)) AS batters,
       count(DISTINCT date) AS game_days, avg(speed) AS mean_speed
FROM first_mart GROUP BY ROLLUP (owner_id, year, month)
