-- uses: landed_fields, current_pitches
WITH winners AS (
    SELECT id, map(list(name), list(spelling)) AS texts, map(list(name), list(number)) AS numbers
    FROM landed_fields WHERE table_name = 'pitches' AND is_last GROUP BY id
)
SELECT * EXCLUDE (pitchInfo, export_hour), 'kept' AS origin
FROM current_pitches ANTI JOIN winners USING (id)
UNION ALL
SELECT id, texts['situationid'], texts['owner'], texts['breakingball'], texts['pitchresult'],
       numbers['strikes'], numbers['balls'], numbers['sequence'], texts['speed'],
       numbers['pitchxposition'], numbers['pitchyposition'], texts['updatedat'],
       CASE WHEN id IN (SELECT id FROM pitches) THEN 'updated' ELSE 'inserted' END
FROM winners
