-- uses: typed_pitches
WITH compared AS (
    SELECT situation_id, CASE WHEN sequence >= 1 THEN sequence END AS number,
           balls < lag(balls) OVER thrown OR strikes < lag(strikes) OVER thrown AS runs_back
    FROM typed_pitches WHERE is_current AND situation_id IS NOT NULL
    WINDOW thrown AS (PARTITION BY situation_id, sequence >= 1 ORDER BY sequence, id)
)
SELECT situation_id, count(*) AS pitches, count(*) - count(number) AS unnumbered,
       count(number) - count(DISTINCT number) AS doubled,
       coalesce(max(number), 0) - count(DISTINCT number) AS missing,
       count(number) FILTER (runs_back) AS backwards
FROM compared GROUP BY situation_id
HAVING unnumbered + doubled + missing + backwards > 0
