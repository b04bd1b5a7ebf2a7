-- uses: marked_mart
SELECT *, misses / pitches AS miss_rate,
       sum(misses) OVER batter / sum(pitches) OVER batter AS batter_miss_rate
FROM (
    SELECT owner_id, batter_name, bat, batter_team, throw, pitching_type_name,
           runner_code BETWEEN 2 AND 7 AS scoring_position,
           count(*) AS pitches, count(*) FILTER (is_hit) AS hits,
           count(*) FILTER (is_miss) AS misses
    FROM marked_mart GROUP BY ALL)
WINDOW batter AS (PARTITION BY owner_id, batter_name, bat, batter_team)
