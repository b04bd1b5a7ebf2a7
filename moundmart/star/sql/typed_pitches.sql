-- Each delivery of a pitch, with its numbers as integers.
-- uses: spelled_numbers
SELECT DISTINCT
    id, export_hour, export_hour = max(export_hour) OVER (PARTITION BY id) AS is_current,
    situationId AS situation_id, breakingBall AS breaking_ball, pitchResult AS pitch_result,
    TRY_CAST(trunc(strikes) AS INT) AS strikes,
    TRY_CAST(trunc(balls) AS INT) AS balls,
    TRY_CAST(trunc(sequence) AS INT) AS sequence,
    TRY_CAST(trunc(number) AS INT) AS speed,
    TRY_CAST(trunc(pitchXPosition) AS INT) AS pitch_x_position,
    TRY_CAST(trunc(pitchYPosition) AS INT) AS pitch_y_position,
    updatedAt AS updated_at
FROM pitches LEFT JOIN spelled_numbers ON spelling = pitches.speed
