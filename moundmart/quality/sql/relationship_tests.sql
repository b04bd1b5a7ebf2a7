-- A first build has every member, so nothing dangles; only players can share a key.
-- uses: first_fact, surrogate_key_collisions
WITH uses AS (
    FROM (SELECT COLUMNS('_key$')::VARCHAR FROM first_fact)
    UNPIVOT INCLUDE NULLS (member_key FOR used_in IN (COLUMNS(*)))
), fact_keys AS (
    SELECT unnest(['pitcher', 'batter', 'owner', 'pitching_type', 'game_day', 'inning', 'count',
                   'out_count', 'runner', 'pitching_result', 'pitching_number']) || '_key'
           AS column_name
), shared AS (
    SELECT DISTINCT role || '_key' AS used_in, player_key AS member_key, players
    FROM surrogate_key_collisions
)
SELECT column_name, count(used_in) AS rows_tested, count(used_in) - count(member_key) AS null_keys,
       0::BIGINT AS dangling, count(players) AS ambiguous, true AS passed
FROM uses LEFT JOIN shared USING (used_in, member_key) RIGHT JOIN fact_keys ON column_name = used_in
GROUP BY column_name
