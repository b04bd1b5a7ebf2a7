-- Each delivery of a game, with its day if the date is a real one.
SELECT DISTINCT
    id AS game_id, export_hour, export_hour = max(export_hour) OVER (PARTITION BY id) AS is_current,
    owner, firstAttackTeam AS first_attack_team, secondAttackTeam AS second_attack_team, date,
    CASE WHEN length(date) = 10 AND TRY_CAST(date AS DATE)::VARCHAR = date
         THEN TRY_CAST(date AS DATE) END AS game_day
FROM games
