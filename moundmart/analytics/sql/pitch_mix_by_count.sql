-- uses: first_fact
SELECT DISTINCT pitcher_key, strikes, balls, pitching_type_english_name AS pitch_type,
       count(*) OVER (PARTITION BY pitcher_key, count_key, pitching_type_key) AS pitches,
       pitches / count(*) OVER (PARTITION BY pitcher_key, count_key) AS share,
       share * count(*) OVER (PARTITION BY pitcher_key)
             / count(*) OVER (PARTITION BY pitcher_key, pitching_type_key) AS lift
FROM first_fact JOIN ball_counts USING (count_key) JOIN pitch_types USING (pitching_type_key)
WHERE pitcher_key IS NOT NULL
