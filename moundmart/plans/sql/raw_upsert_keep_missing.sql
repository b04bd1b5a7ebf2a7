-- uses: landed_fields, current_situations
WITH last_values AS (
    FROM landed_fields WHERE table_name = 'situations'
    QUALIFY arrival = max(arrival) OVER (PARTITION BY id, name)
), patches AS (
    SELECT id, map(list(name), list(spelling)) AS texts, map(list(name), list(number)) AS numbers
    FROM last_values GROUP BY id
)
SELECT id,
       if(map_contains(texts, 'gameid'), texts['gameid'], gameId) AS gameId,
       if(map_contains(texts, 'owner'), texts['owner'], owner) AS owner,
       if(map_contains(texts, 'pitcher'), texts['pitcher'], pitcher) AS pitcher,
       if(map_contains(texts, 'throw'), texts['throw'], throw) AS throw,
       if(map_contains(texts, 'batter'), texts['batter'], batter) AS batter,
       if(map_contains(texts, 'bat'), texts['bat'], bat) AS bat,
       if(map_contains(texts, 'toporbottom'), texts['toporbottom'], topOrBottom) AS topOrBottom,
       if(map_contains(texts, 'inning'), numbers['inning'], inning) AS inning,
       if(map_contains(texts, 'outcounts'), numbers['outcounts'], outCounts) AS outCounts,
       if(map_contains(texts, 'runner'), texts['runner'], runner) AS runner,
       if(map_contains(texts, 'updatedat'), texts['updatedat'], updatedAt) AS updatedAt
FROM current_situations FULL JOIN patches USING (id)
