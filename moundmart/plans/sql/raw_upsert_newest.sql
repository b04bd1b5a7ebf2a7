WITH versions AS (
    SELECT DISTINCT id, gameId, owner, pitcher, throw, batter, bat, topOrBottom, inning, outCounts,
           runner, updatedAt, export_hour
    FROM situations
), judged AS (
    SELECT *, EXISTS (
        FROM versions e
        WHERE e.id = v.id AND e.export_hour < v.export_hour AND e.updatedAt IS NOT NULL
          AND (v.updatedAt IS NULL OR v.updatedAt < e.updatedAt)) AS is_refused
    FROM versions v
)
SELECT * EXCLUDE (is_refused), count(*) FILTER (is_refused) OVER (PARTITION BY id) AS refused
FROM judged
QUALIFY row_number() OVER (PARTITION BY id ORDER BY is_refused, export_hour DESC) = 1
