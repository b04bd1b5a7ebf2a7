-- The mart with a flag for hits and one for missed swings.
-- uses: first_mart
SELECT *, result_english_name IN ('oneBaseHit', 'twoBaseHit', 'threeBaseHit', 'fourBaseHit')
       AS is_hit,
       result_english_name IN ('missedSwing', 'outSwinging', 'droppedThird') AS is_miss
FROM first_mart
