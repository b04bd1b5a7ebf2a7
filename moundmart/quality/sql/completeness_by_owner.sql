-- uses: first_mart
SELECT owner, strftime(game_day, '%Y-%m') AS game_month, count(DISTINCT id) AS event_rows,
       count(pitching_id) AS mart_rows, count(*) - count(pitching_id) AS lost_events,
       mart_rows / event_rows AS ratio, ratio >= 0.8 AS passed
FROM plays LEFT JOIN first_mart ON pitching_id = id
GROUP BY owner, game_month
