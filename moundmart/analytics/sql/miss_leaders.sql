-- uses: marked_mart
SELECT year, pitching_type_name,
       (row_number() OVER (
           PARTITION BY year, pitching_type_name
           ORDER BY misses / pitches DESC, pitches DESC, owner_id, pitcher_name NULLS FIRST,
                    throw NULLS FIRST, pitcher_team NULLS FIRST))::INT AS place,
       * EXCLUDE (year, pitching_type_name), misses / pitches AS miss_rate
FROM (
    SELECT year, pitching_type_name, owner_id, pitcher_name, throw, pitcher_team,
           count(*) AS pitches, count(*) FILTER (is_miss) AS misses
    FROM marked_mart GROUP BY ALL HAVING count(*) >= 20)
QUALIFY place <= 10
