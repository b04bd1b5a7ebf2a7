-- uses: plate_appearances
SELECT batter_key, year(game_day)::INT AS year, count(*) AS turns,
       count(*) FILTER (outcome NOT IN ('free_base', 'sacrifice')) AS at_bats,
       count(*) FILTER (outcome = 'hit') AS hits,
       count(*) FILTER (outcome = 'free_base') AS free_bases,
       count(*) FILTER (outcome = 'strikeout') AS strikeouts,
       coalesce(sum(list_position(
           ['oneBaseHit', 'twoBaseHit', 'threeBaseHit', 'fourBaseHit'], last_result)), 0)::BIGINT
           AS total_bases,
       hits / nullif(at_bats, 0) AS batting_average, total_bases / nullif(at_bats, 0) AS slugging,
       (hits + free_bases) / turns AS on_base_rate
FROM plate_appearances JOIN (SELECT DISTINCT game_id, game_day FROM plays) USING (game_id)
WHERE outcome <> 'open' GROUP BY batter_key, year
