-- uses: plays
SELECT situation_id, game_id, owner, date, pitcher_key, batter_key, count(*) AS pitches,
       string_agg(coalesce(breaking_ball, '?'), '>' ORDER BY sequence NULLS FIRST, id) AS type_path,
       list(pitch_result ORDER BY sequence NULLS FIRST, id)[-1] AS last_result,
       CASE WHEN last_result IN ('oneBaseHit', 'twoBaseHit', 'threeBaseHit', 'fourBaseHit')
           THEN 'hit'
            WHEN last_result IN ('baseOnBalls', 'freePass', 'hitByPitch', 'interference')
                THEN 'free_base'
            WHEN last_result IN ('outSwinging', 'outLooking', 'struckOut', 'droppedThird')
                THEN 'strikeout'
            WHEN last_result IN ('sacBunt', 'sacFly') THEN 'sacrifice'
            WHEN last_result IN ('groundOut', 'flyOut', 'twinKilling', 'reachedOnError',
                                 'choicePlay')
                THEN 'in_play'
            ELSE 'open' END AS outcome
FROM plays GROUP BY situation_id, game_id, owner, date, pitcher_key, batter_key
