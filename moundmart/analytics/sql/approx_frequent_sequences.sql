-- uses: plays
WITH runs AS (
    SELECT list(coalesce(breaking_ball, '?') || ':' || coalesce(pitch_result, '?')) OVER (
        PARTITION BY situation_id ORDER BY sequence NULLS FIRST, id ROWS 2 PRECEDING) AS run
    FROM plays
)
SELECT array_to_string(run, '>') AS pattern, count(*) AS occurrences,
       (sum(count(*)) OVER ())::BIGINT AS total
FROM runs WHERE len(run) = 3 GROUP BY pattern QUALIFY 1000 * occurrences >= total
