-- uses: typed_pitches, typed_situations
SELECT game_id, pitcher, count(*) AS pitches, count(speed) AS timed, avg(speed) AS mean_speed,
       max(speed) AS max_speed
FROM typed_pitches p JOIN typed_situations s USING (situation_id)
WHERE p.is_current AND s.is_current GROUP BY ALL
