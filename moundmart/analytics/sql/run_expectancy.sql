-- uses: typed_situations
WITH kept AS (
    FROM typed_situations
    WHERE is_current AND game_id IN (SELECT id FROM games) AND top_or_bottom IN ('top', 'bottom')
      AND inning IS NOT NULL
      AND first_attack_team_score IS NOT NULL AND second_attack_team_score IS NOT NULL
), scored AS (
    SELECT now.situation_id, now.out_counts, now.runner AS runner_code,
           min(CASE now.top_or_bottom
               WHEN 'top' THEN later.first_attack_team_score::BIGINT - now.first_attack_team_score
               ELSE later.second_attack_team_score::BIGINT - now.second_attack_team_score END)
                   AS runs
    FROM kept now JOIN kept later
        ON later.game_id = now.game_id AND later.top_or_bottom <> now.top_or_bottom
       AND later.inning = now.inning + (now.top_or_bottom = 'bottom')::BIGINT
    GROUP BY ALL
)
SELECT out_counts, runner_code, count(*) AS turns, avg(runs) AS mean_runs,
       avg((runs > 0)::INT) AS scoring_share
FROM scored WHERE runs >= 0 AND out_counts BETWEEN 0 AND 2 AND runner_code BETWEEN 0 AND 7
GROUP BY ALL
