-- uses: landed_states
SELECT id, export_hour, texts['owner'] AS owner, texts['date'] AS date,
       texts['firstattackteam'] AS firstAttackTeam, texts['secondattackteam'] AS secondAttackTeam
FROM landed_states WHERE table_name = 'games'
