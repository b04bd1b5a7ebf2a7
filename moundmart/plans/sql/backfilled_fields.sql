-- The cleaned fields of a full export, one row each, in the shape of landed_fields.
-- uses: current_games, current_situations, current_pitches, current_accounts
WITH g AS (
    SELECT * EXCLUDE (firstAttackMember, secondAttackMember, pk, export_hour) FROM current_games
), s AS (SELECT * EXCLUDE (detailsForNextBatter, export_hour) FROM current_situations
), p AS (SELECT * EXCLUDE (pitchInfo, export_hour) FROM current_pitches
), a AS (SELECT * EXCLUDE (export_hour) FROM current_accounts
), items AS (
    SELECT 'games' AS table_name, id AS item_id, to_json(g) AS item FROM g
    UNION ALL SELECT 'situations', id, to_json(s) FROM s
    UNION ALL SELECT 'pitches', id, to_json(p) FROM p
    UNION ALL SELECT 'app_users', id, to_json(a) FROM a
), fields AS (
    SELECT table_name, item_id AS id, f.key AS column_name, lower(f.key) AS name,
           f.value ->> '$' AS spelling,
           CASE WHEN f.type NOT IN ('VARCHAR', 'NULL') THEN spelling::DOUBLE END AS number
    FROM items, json_each(item) f
)
SELECT * REPLACE (CASE WHEN isfinite(number) IS NOT FALSE THEN spelling END AS spelling,
                  CASE WHEN isfinite(number) THEN number END AS number)
FROM fields
