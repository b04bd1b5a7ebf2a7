-- uses: pitch_saves
SELECT owner, date_trunc('hour', saved_at) AS hour_start, count(*) AS saves,
       count(DISTINCT id) AS pitches,
       count(*) FILTER (first_export > saved_at + INTERVAL 1 HOUR) AS late_saves
FROM pitch_saves GROUP BY ALL
