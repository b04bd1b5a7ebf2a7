-- uses: current_situations, current_pitches, spelled_numbers
WITH fields AS (
    SELECT 'situations' AS table_name, unnest([
        'inning', 'outCounts', 'runner', 'firstAttackTeamScore', 'secondAttackTeamScore'])
            AS field_name
    UNION ALL SELECT 'pitches', unnest([
        'strikes', 'balls', 'sequence', 'speed', 'pitchXPosition', 'pitchYPosition'])
), cells AS (
    SELECT field_name, number::VARCHAR AS written, number
    FROM current_situations UNPIVOT INCLUDE NULLS (number FOR field_name IN (
        inning, outCounts, firstAttackTeamScore, secondAttackTeamScore))
    UNION ALL SELECT field_name, number::VARCHAR, number
    FROM current_pitches UNPIVOT INCLUDE NULLS (number FOR field_name IN (
        strikes, balls, sequence, pitchXPosition, pitchYPosition))
    UNION ALL SELECT 'runner', runner, number
    FROM current_situations LEFT JOIN spelled_numbers ON spelling = runner
    UNION ALL SELECT 'speed', speed, number
    FROM current_pitches LEFT JOIN spelled_numbers ON spelling = speed
), judged AS (
    SELECT field_name, CASE
        WHEN written IS NULL THEN 'null'
        WHEN regexp_full_match(written, ' *') THEN 'blank'
        WHEN number IS NULL OR isnan(number) THEN 'not numeric'
        WHEN trunc(number) NOT BETWEEN -2147483648 AND 2147483647 THEN 'too large'
        WHEN trunc(number) <> number THEN 'truncated'
        ELSE 'whole' END AS fate
    FROM cells
)
SELECT table_name, field_name,
       count(*) FILTER (fate = 'null') AS null_values, count(*) FILTER (fate = 'blank') AS blank,
       count(*) FILTER (fate = 'not numeric') AS not_numeric,
       count(*) FILTER (fate = 'too large') AS too_large,
       count(*) FILTER (fate = 'truncated') AS truncated, count(*) FILTER (fate = 'whole') AS whole
FROM fields LEFT JOIN judged USING (field_name) GROUP BY ALL
