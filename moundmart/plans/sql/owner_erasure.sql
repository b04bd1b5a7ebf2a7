-- uses: current_games, current_situations, current_pitches, plays, owner_versions
WITH gone AS (
    SELECT owner FROM app_users WHERE owner IS NOT NULL
    GROUP BY owner HAVING max(export_hour) < (SELECT max(export_hour) FROM app_users)
), g AS (
    SELECT id, owner, owner IN (FROM gone) AS erased FROM current_games
), s AS (
    SELECT id, owner, owner IN (FROM gone) OR gameId IN (SELECT id FROM g WHERE erased) AS erased
    FROM current_situations
), p AS (
    SELECT id, owner,
           owner IN (FROM gone) OR situationId IN (SELECT id FROM s WHERE erased) AS erased
    FROM current_pitches
), members AS (
    SELECT 'dim_pitcher' AS table_name, owner
    FROM (SELECT DISTINCT owner, pitcher, throw, team_for_pitcher FROM plays)
    UNION ALL SELECT 'dim_batter', owner
    FROM (SELECT DISTINCT owner, batter, bat, team_for_batter FROM plays)
    UNION ALL SELECT 'dim_owner', owner_id FROM owner_versions
), judged AS (
    SELECT *, owner IN (FROM gone) AS erased FROM members
    UNION ALL SELECT 'games', owner, erased FROM g
    UNION ALL SELECT 'situations', owner, erased FROM s
    UNION ALL SELECT 'pitches', owner, erased FROM p
    UNION ALL SELECT 'fact_pitching', plays.owner, erased FROM plays JOIN p USING (id)
)
SELECT table_name, owner, count(*) AS rows_before,
       count(*) FILTER (erased IS NOT TRUE) AS rows_after
FROM judged GROUP BY ALL
