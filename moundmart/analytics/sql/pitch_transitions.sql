-- uses: plays
SELECT pitcher_key, from_type, to_type, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY pitcher_key, from_type) AS share
FROM (
    SELECT pitcher_key, breaking_ball AS from_type,
           lead(breaking_ball) OVER (PARTITION BY situation_id ORDER BY sequence NULLS FIRST, id)
               AS to_type
    FROM plays)
WHERE from_type <> '' AND to_type <> '' GROUP BY pitcher_key, from_type, to_type
