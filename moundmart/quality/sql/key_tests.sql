-- uses: dim_batter, dim_pitcher, dim_game_day, fact_incremental
WITH tested(model, column_name) AS (
    VALUES ('dim_batter', 'batter_key'), ('dim_pitcher', 'pitcher_key'),
           ('dim_game_day', 'game_day_key'), ('fact_pitching', 'pitching_id')
), held AS (
    SELECT 'dim_batter' AS model, batter_key AS value FROM dim_batter
    UNION ALL SELECT 'dim_pitcher', pitcher_key FROM dim_pitcher
    UNION ALL SELECT 'dim_game_day', game_day_key::VARCHAR FROM dim_game_day
    UNION ALL SELECT 'fact_pitching', pitching_id FROM fact_incremental
), results AS (
    SELECT model, column_name, unnest(['unique', 'not_null']) AS test_name,
           count(holders) AS rows_tested,
           unnest([count(DISTINCT value) FILTER (holders > 1), count(holders) - count(value)])
               AS failures
    FROM tested
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY model, value) AS holders FROM held)
        USING (model)
    GROUP BY model, column_name
)
SELECT *, failures = 0 AS passed FROM results
