-- Each delivery of a situation, with its numbers as integers.
-- uses: spelled_numbers
SELECT DISTINCT
    id AS situation_id, export_hour,
    export_hour = max(export_hour) OVER (PARTITION BY id) AS is_current,
    gameId AS game_id, pitcher, throw, batter, bat, topOrBottom AS top_or_bottom, title,
    TRY_CAST(trunc(inning) AS INT) AS inning,
    TRY_CAST(trunc(outCounts) AS INT) AS out_counts,
    TRY_CAST(trunc(number) AS INT) AS runner,
    TRY_CAST(trunc(firstAttackTeamScore) AS INT) AS first_attack_team_score,
    TRY_CAST(trunc(secondAttackTeamScore) AS INT) AS second_attack_team_score
FROM situations LEFT JOIN spelled_numbers ON spelling = situations.runner
