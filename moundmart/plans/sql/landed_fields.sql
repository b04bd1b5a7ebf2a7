-- The fields of the landed items that have a text id, by lower-case name. DuckDB strips the white
-- space from a nested value, so its spelling is searched for in the body.
-- uses: landed_items
WITH fields AS (
    SELECT table_name, export_hour, (export_hour, file_id, place) AS arrival, lower(f.key) AS name,
           file_id, f.value ->> '$' AS compact, f.type AS kind
    FROM landed_items, json_each(item) f
    QUALIFY row_number() OVER (PARTITION BY file_id, place, lower(f.key) ORDER BY f.id DESC) = 1
), identified AS (
    SELECT fields.*,
        CASE WHEN kind IN ('OBJECT', 'ARRAY') AND name IN ('speed', 'runner')
             THEN regexp_extract(body, array_to_string(
                 [regexp_escape(sign) FOR sign IN string_split(compact, '')], '\s*'))
             ELSE compact END AS spelling,
        max(compact) FILTER (name = 'id' AND kind = 'VARCHAR') OVER (PARTITION BY arrival) AS id
    FROM fields JOIN landing_files USING (file_id)
)
SELECT *, arrival = max(arrival) OVER (PARTITION BY table_name, id) AS is_last,
       CASE WHEN regexp_full_match(spelling,
               ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(spelling) AS DOUBLE) END AS number
FROM identified WHERE id IS NOT NULL
