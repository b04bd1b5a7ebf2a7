-- uses: current_pitches
SELECT id AS pitching_id, situationId AS situation_id, trunc(p.sequence)::INT AS sequence,
       min(id) OVER same_pitch AS kept_id, count(*) OVER same_pitch AS copies
FROM current_pitches p
WHERE situationId IS NOT NULL AND TRY_CAST(trunc(p.sequence) AS INT) >= 1
WINDOW same_pitch AS (PARTITION BY situationId, owner, p.sequence, strikes, balls, breakingBall,
                                   pitchResult, speed, pitchXPosition, pitchYPosition, pitchInfo)
QUALIFY id <> kept_id
