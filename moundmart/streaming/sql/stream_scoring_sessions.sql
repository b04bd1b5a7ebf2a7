-- uses: pitch_saves
WITH marked AS (
    SELECT owner, saved_at,
           saved_at - lag(saved_at) OVER (PARTITION BY owner ORDER BY saved_at) > INTERVAL 30 MINUTE
               AS starts
    FROM pitch_saves WHERE owner IS NOT NULL
)
SELECT owner, min(saved_at) AS first_save, max(saved_at) AS last_save, count(*) AS saves
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY owner ORDER BY saved_at) AS run
      FROM marked)
GROUP BY owner, run
