-- uses: landed_states
SELECT id, export_hour, texts['gameid'] AS gameId, texts['pitcher'] AS pitcher,
       texts['throw'] AS throw, texts['batter'] AS batter, texts['bat'] AS bat,
       texts['toporbottom'] AS topOrBottom, texts['title'] AS title, texts['runner'] AS runner,
       numbers['inning'] AS inning, numbers['outcounts'] AS outCounts,
       numbers['firstattackteamscore'] AS firstAttackTeamScore,
       numbers['secondattackteamscore'] AS secondAttackTeamScore
FROM landed_states WHERE table_name = 'situations'
