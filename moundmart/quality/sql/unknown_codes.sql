-- uses: coded_versions
WITH events AS (FROM coded_versions WHERE is_current),
misses(lookup_name, code_1, code_2, owner) AS (
    SELECT 'half_innings', inning::VARCHAR, top_or_bottom, owner
    FROM events WHERE inning_key IS NULL
    UNION ALL SELECT 'out_states', out_counts::VARCHAR, NULL, owner
    FROM events WHERE out_count_key IS NULL
    UNION ALL SELECT 'ball_counts', strikes::VARCHAR, balls::VARCHAR, owner
    FROM events WHERE count_key IS NULL
    UNION ALL SELECT 'pitch_numbers', sequence::VARCHAR, NULL, owner
    FROM events WHERE pitching_number_key IS NULL
    UNION ALL SELECT 'runner_states', runner::VARCHAR, NULL, owner
    FROM events WHERE runner_key IS NULL
    UNION ALL SELECT 'pitch_types', breaking_ball, NULL, owner
    FROM events WHERE pitching_type_key IS NULL
    UNION ALL SELECT 'pitch_results', pitch_result, NULL, owner
    FROM events WHERE pitching_result_key IS NULL
)
SELECT lookup_name, code_1, code_2, count(*) AS pitches, count(DISTINCT owner) AS owners
FROM misses GROUP BY ALL
