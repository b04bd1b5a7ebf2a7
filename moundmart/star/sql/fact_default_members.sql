-- uses: coded_versions, owner_versions
SELECT id AS pitching_id,
       CASE WHEN has_pitcher THEN pitcher_key END AS pitcher_key,
       CASE WHEN has_batter THEN batter_key END AS batter_key,
       owner_key,
       coalesce(pitching_type_key, 0) AS pitching_type_key,
       game_day_key,
       coalesce(inning_key, 0) AS inning_key,
       coalesce(count_key, 0) AS count_key,
       coalesce(out_count_key, 0) AS out_count_key,
       coalesce(runner_key, 0) AS runner_key,
       coalesce(pitching_result_key, 0) AS pitching_result_key,
       coalesce(pitching_number_key, 0) AS pitching_number_key,
       (7 - list_count([e.pitching_type_key, e.inning_key, e.count_key, e.out_count_key,
                        e.runner_key, e.pitching_result_key, e.pitching_number_key]))::INT
                            AS defaulted
FROM coded_versions e LEFT JOIN owner_versions ON owner_id = owner AND valid_to IS NULL
WHERE is_current
