-- uses: landed_states
SELECT id, export_hour, texts['situationid'] AS situationId, texts['breakingball'] AS breakingBall,
       texts['pitchresult'] AS pitchResult, texts['speed'] AS speed,
       texts['updatedat'] AS updatedAt, numbers['strikes'] AS strikes, numbers['balls'] AS balls,
       numbers['sequence'] AS sequence, numbers['pitchxposition'] AS pitchXPosition,
       numbers['pitchyposition'] AS pitchYPosition
FROM landed_states WHERE table_name = 'pitches'
