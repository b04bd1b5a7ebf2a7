-- uses: fact_incremental, first_fact, plays, dim_pitcher, dim_batter
WITH resolved AS (
    SELECT f.* REPLACE (
        CASE WHEN (owner, pitcher, throw, team_for_pitcher)::VARCHAR IN (
            SELECT (owner, pitcher_name, throw, pitcher_team)::VARCHAR FROM dim_pitcher)
        THEN f.pitcher_key END AS pitcher_key,
        CASE WHEN (owner, batter, bat, team_for_batter)::VARCHAR IN (
            SELECT (owner, batter_name, bat, batter_team)::VARCHAR FROM dim_batter)
        THEN f.batter_key END AS batter_key)
    FROM first_fact f JOIN plays ON id = pitching_id
), candidates AS (
    SELECT 1 AS choice, * FROM fact_incremental
    UNION ALL BY NAME SELECT 2 AS choice, * FROM resolved
), repaired_keys AS (
    SELECT pitching_id, arg_min(COLUMNS('_key$'), choice) FROM candidates GROUP BY pitching_id
), filled_before AS (
    SELECT pitching_id, list_count([UNPACK(COLUMNS('_key$')::VARCHAR)]) AS before
    FROM fact_incremental
), filled_after AS (
    SELECT *, list_count([UNPACK(COLUMNS('_key$')::VARCHAR)]) AS after FROM repaired_keys
)
SELECT * EXCLUDE (before, after), (after - before)::INT AS repaired, (11 - after)::INT AS still_null
FROM filled_after JOIN filled_before USING (pitching_id)
