-- uses: first_fact
WITH cells AS (
    FROM (SELECT pitching_id, COLUMNS('_key$') IS NULL FROM first_fact)
    UNPIVOT (is_null FOR name IN (COLUMNS('_key$')))
), reasons AS (
    SELECT pitching_id,
           coalesce(string_agg(name, ',' ORDER BY name)
                    FILTER (is_null AND name <> 'count_key'), '')
               AS missing_keys
    FROM cells GROUP BY pitching_id
)
SELECT missing_keys, count(*) AS pitches, count(*) / (SELECT count(*) FROM first_fact) AS share,
       min(pitching_id) AS example_id
FROM reasons GROUP BY missing_keys
